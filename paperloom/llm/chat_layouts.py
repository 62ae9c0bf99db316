"""Normalise prompt, instruction and message records with different layouts into canonical turns.

A layout declares the nested field paths that hold a record's roles and texts. A record's
fingerprint is a hash of the declared paths it contains, so undeclared fields do not affect it. A
lookup table from fingerprint to layout selects the mapping for each record. If the fingerprint is
not in the table, the record falls back to the first layout whose required paths are all present.
Implemented entirely with Spark SQL expressions.
"""

import functools
import itertools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions import json_values
from paperloom.operators.partitioning import with_column_once
from paperloom.session import configure

# Maps role aliases used by other datasets to the three canonical roles.
ROLE_NAMES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
}

# Matches any array element in a declared path.
_ARRAY_WILDCARD = "[*]."


def _get_string(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _get_text(value: Column, path: str) -> Column:
    """Extract text stored either as a string or as an array of parts with a ``text`` field."""
    parts = F.try_variant_get(value, f"$.{path}", "array<struct<text: string>>")
    return F.coalesce(F.array_join(parts["text"], ""), _get_string(value, path))


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class FixedRoleMessage:
    """A single turn with a fixed role, whose text is the ``fields`` joined by blank lines."""

    role: str
    fields: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        texts = [F.nullif(_get_text(record, field), F.lit("")) for field in self.fields]
        return F.array(_make_turn(F.lit(self.role), F.concat_ws("\n\n", *texts)))


@dataclass(frozen=True)
class Message:
    """A single turn whose role and text are read from two fields."""

    role: str
    text: str

    @property
    def fields(self) -> tuple[str, ...]:
        return (self.role, self.text)

    def turns(self, record: Column) -> Column:
        return F.array(
            _make_turn(_get_string(record, self.role), _get_text(record, self.text))
        )


@dataclass(frozen=True)
class Messages:
    """One turn per element of the array at ``path``, with roles normalised by ``ROLE_NAMES``."""

    path: str
    role: str
    text: str

    @property
    def fields(self) -> tuple[str, ...]:
        # A message such as a tool call may lack its text, or even its role.
        return (f"{self.path}{_ARRAY_WILDCARD}{self.role}",)

    def turns(self, record: Column) -> Column:
        role_map = F.create_map(*map(F.lit, itertools.chain(*ROLE_NAMES.items())))

        def parse_turn(element: Column) -> Column:
            role = _get_string(element, self.role)
            return _make_turn(
                F.coalesce(role_map[role], role), _get_text(element, self.text)
            )

        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"), parse_turn
        )


@dataclass(frozen=True)
class Layout:
    """A mapping from a record to its turns, defined by an ordered sequence of ``parts``.

    A record matches if it contains every field of those parts except the ``optional`` ones.
    ``system`` names an optional system prompt field. For records that hold a single turn of a
    conversation, ``number`` names the turn number field.
    """

    name: str
    parts: tuple[FixedRoleMessage | Message | Messages, ...]
    optional: tuple[str, ...] = ()
    system: str | None = "system"
    number: str | None = None

    @property
    def required(self) -> frozenset[str]:
        fields = {self.number, *(field for part in self.parts for field in part.fields)}
        return frozenset(fields - {None, *self.optional})

    def turns(self, record: Column) -> Column:
        turns = F.concat(*(part.turns(record) for part in self.parts))
        if self.system:
            system_turns = FixedRoleMessage("system", (self.system,)).turns(record)
            turns = F.concat(
                F.filter(system_turns, lambda turn: turn["text"] != ""), turns
            )
        offset = (
            F.try_variant_get(record, f"$.{self.number}", "long")
            if self.number
            else F.lit(0)
        )
        return F.transform(
            turns, lambda turn, i: turn.withField("turn", offset.cast("long") + i)
        )


def _qa_layout(question: str, answer: str) -> Layout:
    return Layout(
        f"{question}_{answer}",
        (
            FixedRoleMessage("user", (question,)),
            FixedRoleMessage("assistant", (answer,)),
        ),
    )


def _instruction_layout(context: str, answer: str) -> Layout:
    parts = (
        FixedRoleMessage("user", ("instruction", context)),
        FixedRoleMessage("assistant", (answer,)),
    )
    return Layout(f"instruction_{answer}", parts, optional=(context,))


# In priority order: a record that matches several layouts uses the first.
LAYOUTS = (
    Layout("messages", (Messages("messages", "role", "content"),)),
    Layout("speaker_list", (Messages("conversations", "from", "value"),)),
    Layout("turn_row", (Message("role", "text"),), system=None, number="turn"),
    Layout(
        "request_log",
        (
            Messages("request.messages", "role", "content"),
            FixedRoleMessage("assistant", ("response.choices[0].message.content",)),
        ),
    ),
    _instruction_layout("input", "output"),
    _instruction_layout("context", "response"),
    _qa_layout("prompt", "completion"),
    _qa_layout("prompt", "response"),
    _qa_layout("question", "answer"),
)


def _has_path(record: Column, path: str) -> Column:
    array_path, wildcard, element_path = path.partition(_ARRAY_WILDCARD)
    if wildcard:
        elements = F.try_variant_get(record, f"$.{array_path}", "array<variant>")
        return F.exists(elements, lambda element: _has_path(element, element_path))
    return F.try_variant_get(record, f"$.{path}", "variant").isNotNull()


def _fingerprint(record: Column, paths: frozenset[str]) -> Column:
    """Hash the subset of ``paths`` present in the record, including those with null values."""
    return F.xxhash64(
        *(F.when(_has_path(record, path), F.lit(path)) for path in sorted(paths))
    )


def _first_matching_layout(record: Column, layouts: Sequence[Layout]) -> Column:
    """Return the name of the first layout whose required paths exist, ignoring extra fields."""

    def matches(layout: Layout) -> Column:
        conditions = (_has_path(record, path) for path in sorted(layout.required))
        return functools.reduce(operator.and_, conditions, F.lit(True))

    return F.coalesce(*(F.when(matches(layout), layout.name) for layout in layouts))


def _layouts_by_fingerprint(layouts: Sequence[Layout]) -> Column:
    """Build a map literal from fingerprint to layout name.

    Covers each layout alone, with one extra declared field, and combined with another layout.
    """
    single_paths = {frozenset([path]) for layout in layouts for path in layout.required}
    extras = {frozenset(), *single_paths, *(layout.required for layout in layouts)}
    path_sets = sorted(
        {layout.required | extra for layout in layouts for extra in extras}, key=sorted
    )
    names = [
        next(layout.name for layout in layouts if layout.required <= paths)
        for paths in path_sets
    ]

    def to_sql_literals(values: Sequence[str]) -> str:
        return ", ".join("'{}'".format(value.replace("'", "\\'")) for value in values)

    hashes = ", ".join(
        f"xxhash64({to_sql_literals(sorted(paths))})" for paths in path_sets
    )
    return F.expr(f"map_from_arrays(array({hashes}), array({to_sql_literals(names)}))")


def detect_layouts(
    records_df: DataFrame,
    json_column: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return ``conv_id, record, fingerprint, layout`` per row; ``layout`` is null if none matches.

    The record is parsed from ``json_column`` if given, or else built from the row's own columns,
    including nested ones.
    """
    configure(records_df.sparkSession)
    required_paths = frozenset().union(*(layout.required for layout in layouts))
    if json_column:
        record = json_values.parse(F.col(json_column))
    else:
        all_paths = required_paths.union(
            *({*layout.optional, layout.system or ""} for layout in layouts)
        )
        root_columns = {
            "conv_id",
            *(path.replace("[", ".").partition(".")[0] for path in all_paths),
        }
        record = F.to_variant_object(
            F.struct(*(name for name in records_df.columns if name in root_columns))
        )
    parsed_df = with_column_once(records_df, "record", record).select(
        "conv_id", "record"
    )
    fingerprinted_df = with_column_once(
        parsed_df, "fingerprint", _fingerprint(F.col("record"), required_paths)
    )
    mapped_layout = _layouts_by_fingerprint(layouts)[F.col("fingerprint")]
    return fingerprinted_df.withColumn(
        "layout",
        F.coalesce(mapped_layout, _first_matching_layout(F.col("record"), layouts)),
    )


def rejected_records(
    records_df: DataFrame,
    json_column: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return each unmatched record's ``conv_id`` and ``reason`` (``no_json`` or ``no_layout``)."""
    unmatched_df = detect_layouts(records_df, json_column, layouts).filter(
        F.col("layout").isNull()
    )
    reason = F.when(F.col("record").isNull(), "no_json").otherwise("no_layout")
    return unmatched_df.select("conv_id", reason.alias("reason"))


def canonical_turns(
    records_df: DataFrame,
    json_column: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Explode records into ``conv_id, turn, role, text, layout`` rows; see ``detect_layouts``.

    Records are converted independently and are not deduplicated. Null ids, turn numbers, roles and
    texts are preserved. Records that are not JSON objects or match no layout produce no turns; use
    ``rejected_records`` to list them. Text length is unlimited, and empty input returns no rows.
    Fields and columns not declared by any layout are ignored.
    """
    record = F.col("record")
    turn_exprs = [
        F.when(F.col("layout") == layout.name, layout.turns(record))
        for layout in layouts
    ]
    detected_df = detect_layouts(records_df, json_column, layouts)
    turns_df = detected_df.select(
        "conv_id", "layout", F.inline(F.coalesce(*turn_exprs))
    )
    return turns_df.select("conv_id", "turn", "role", "text", "layout")
