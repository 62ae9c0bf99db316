"""Column constraints for the relational tables. Jobs enforce them because Parquet does not."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.operators.partitioning import lookup
from paperloom.settings import EMBEDDING_DIMS

NOT_NULL = "not_null"
MAX_LENGTH = "max_length"
RANGE = "range"
SIZE = "size"
UNIQUE = "unique"


@dataclass(frozen=True)
class TableConstraints:
    """A table's constraints. As in SQL, nulls satisfy every constraint except ``not_null``."""

    not_null: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    sizes: Mapping[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()

    def _findings(self) -> list[Column]:
        checks = [
            *((NOT_NULL, name, F.col(name).isNull()) for name in self.not_null),
            *(
                (MAX_LENGTH, name, F.length(name) > limit)
                for name, limit in self.max_length.items()
            ),
            *(
                (RANGE, name, ~F.col(name).between(*bounds))
                for name, bounds in self.ranges.items()
            ),
            *(
                (SIZE, name, F.array_size(name) != size)
                for name, size in self.sizes.items()
            ),
        ]
        return [
            F.when(is_violated, f"{constraint}:{name}")
            for constraint, name, is_violated in checks
        ]

    def first_violation(self) -> Column:
        """Return the first row-level violation as ``constraint:column``, or null if there is none."""
        return F.coalesce(*self._findings())

    def violations(self, df: DataFrame, key: Column) -> DataFrame:
        """Return ``(row_key, violation)`` for every row-level and uniqueness violation."""
        key = key.alias("row_key")
        violations_df = df.select(
            key, F.explode(F.array_compact(F.array(*self._findings())))
        )
        for name in self.unique:
            values = df.filter(F.col(name).isNotNull()).select(
                key, F.col(name).alias("value")
            )
            duplicate_values = (
                values.groupBy("value").count().filter(F.col("count") > 1)
            )
            duplicate_rows = lookup(values, duplicate_values, ["value"], "left_semi")
            violations_df = violations_df.union(
                duplicate_rows.select("row_key", F.lit(f"{UNIQUE}:{name}"))
            )
        return violations_df.toDF("row_key", "violation")

    def enforce(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Apply row-level constraints, returning valid rows and rejected rows with their ``reason``."""
        return split_by_reason(df, self.first_violation())


def split_by_reason(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (null ``reason``) and rejected rows with a ``reason`` column."""
    rejected = df.filter(reason.isNotNull()).withColumn("reason", reason)
    return df.filter(reason.isNull()), rejected


# Required columns, maximum lengths in characters, value ranges and unique columns for each table.
USER_CONSTRAINTS = TableConstraints(
    not_null=("email", "nom"),
    max_length={"email": 255, "nom": 255, "prenom": 255, "institution": 500},
    unique=("id", "email"),
)
INTERACTION_CONSTRAINTS = TableConstraints(
    not_null=("user_id", "article_id", "action_type"),
    max_length={"article_id": 255, "action_type": 50, "recommended_by": 50},
    ranges={"rating": (1, 5)},
    unique=("id",),
)
SESSION_CONSTRAINTS = TableConstraints(
    not_null=("user_id", "token", "expires_at"), unique=("id", "token")
)
RECOMMENDATION_LOG_CONSTRAINTS = TableConstraints(
    not_null=("results_ids", "algorithm"),
    max_length={"algorithm": 50, "embedding_model": 100},
    unique=("id",),
)
CATALOG_CONSTRAINTS = TableConstraints(
    not_null=("source", "title"),
    max_length={"id": 255, "source": 50, "journal": 500},
    unique=("id",),
)
VECTOR_CONSTRAINTS = TableConstraints(sizes={"embedding": EMBEDDING_DIMS})
