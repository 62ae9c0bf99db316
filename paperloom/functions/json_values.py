"""Strictly typed access to JSON through Spark's variant type.

``from_json`` coerces types and cannot distinguish a missing key from a null. Variants preserve
both distinctions: a missing key is a SQL null, and a JSON null has the type ``VOID``.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom import schemas

# Accept only standard JSON, with no limit on string or number length.
_READER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def parse(text: Column) -> Column:
    """Parse the entire text as a single JSON value. Return null if invalid."""
    # Spark stops parsing after the first value. To reject trailing garbage, wrap the text in an
    # array and check for a sentinel after it. The sentinel is the text's digest, to prevent forgery.
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))

    def extract_single_value(elements: Column) -> Column:
        return F.when(
            F.get(elements, 1).try_cast("string") == F.md5(text), F.get(elements, 0)
        )

    parsed = F.from_json(wrapped, "variant", _READER_OPTIONS)
    return F.transform(F.array(as_array(parsed)), extract_single_value)[0]


def parse_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse the given top-level keys into a struct of variants, or null if not a JSON object."""
    return parse(text).try_cast(
        f"struct<{schemas.to_ddl(dict.fromkeys(keys, 'variant'))}>"
    )


def is_non_null(value: Column) -> Column:
    """Return whether the value is present and not a JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def as_array(value: Column) -> Column:
    """Return the elements if the value is a JSON array, else null."""
    return value.try_cast("array<variant>")


def if_array(value: Column) -> Column:
    """Return the value if it is a JSON array, else null. Unlike ``as_array``, reads one element."""
    is_non_empty = F.try_variant_get(value, "$[0]", "variant").isNotNull()
    return F.when(is_non_empty, value).when(as_array(value).isNotNull(), value)


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_int(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 32 bits, else null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def as_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, else null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def as_strings(value: Column) -> Column:
    """Return the value if it is a JSON array of nullable strings, else null."""
    is_string_array = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(is_string_array, value.try_cast("array<string>"))


def as_type(value: Column, kind: str) -> Column:
    """Return the value if its JSON type matches the column type ``kind``, else null."""
    converters = {
        schemas.STRING: as_string,
        schemas.INT: as_int,
        schemas.STRINGS: as_strings,
    }
    return converters[kind](value)
