"""Audit how many documents each filter removes, for every possible filter order.

Filters are modelled as players in a cooperative game, where a coalition's value is the number of
documents that fail any of its filters. Values are stored in an array indexed by coalition bitmask.
The count removed at any step is the difference between two values, and a filter's Shapley value is
the potential of the full set minus the potential without that filter (Hart and Mas-Colell, 1989).
A single scan of the texts therefore covers all orders.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.operators.partitioning import (
    flag_matches,
    lookup,
    repartition_if_small,
    with_column_once,
)
from paperloom.sources.scratch import materialize

# DuckDB SQL equivalent of ``audit_corpus`` over the ``documents`` and ``labels`` tables.
FILTER_STEPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        concat(
            CASE WHEN len(words) < 200 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
            CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text) THEN 'C' END,
            CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
            CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END
        ) AS fails,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter, unnest([1, 2, 3, 4, 5]) AS step
), orders AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT part, filter_order, step, fails, good, toxic,
        contains(fails, substr(filter_order, step, 1)) AS failing,
        regexp_matches(fails, concat('[_', substr(filter_order, 1, step - 1), ']')) AS gone
    FROM judged, orders, letters
), steps AS (
    SELECT part, filter_order, step,
        count(*) FILTER (NOT failing AND NOT gone) AS kept,
        count(*) FILTER (failing AND NOT gone) AS removed,
        count(*) FILTER (failing AND gone) AS redundant,
        count(*) FILTER (failing AND length(fails) = 1) AS unique_fails,
        count(*) FILTER (failing AND NOT gone AND good) AS good_lost,
        count(*) FILTER (failing AND NOT gone AND toxic) AS toxic_lost
    FROM fates
    GROUP BY part, filter_order, step
)
SELECT *,
    CAST(sum(removed) OVER (PARTITION BY part, substr(filter_order, step, 1)) AS BIGINT) AS shapley
FROM steps
"""


def _coalition_values(
    df: DataFrame,
    fail_conditions: Sequence[Column],
    part: Column,
    groups: Sequence[Column],
) -> DataFrame:
    """Compute each part's ``size`` and ``worths[g][c]``, the count coalition c removes from group g."""
    failure_mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(fail_conditions)
    )
    mask_counts_df = df.groupBy(part.alias("part"), failure_mask.alias("pattern")).agg(
        F.array(*map(F.count_if, groups)).alias("counts")
    )

    def coalition_value(group: Column, coalition: Column) -> Column:
        matching = F.filter(
            "tallies", lambda entry: entry["pattern"].bitwiseAND(coalition) != 0
        )
        return _array_sum(F.transform(matching, lambda entry: entry["counts"][group]))

    def values_for_group(group: Column) -> Column:
        return F.transform(
            _range_array(0, 2 ** len(fail_conditions)),
            lambda mask: coalition_value(group, mask),
        )

    parts_df = mask_counts_df.groupBy("part").agg(
        F.sum(F.col("counts")[0]).alias("size"),
        F.collect_list(F.struct("pattern", "counts")).alias("tallies"),
    )
    return with_column_once(
        parts_df, "worths", F.transform(_range_array(0, len(groups)), values_for_group)
    )


def _range_array(start: int, stop: int) -> Column:
    return F.sequence(F.lit(start), F.lit(stop - 1))


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda total, value: total + value
    )


def scaled_potentials(coalition_values: Column, num_players: int) -> Column:
    """Return the potential of each coalition S, multiplied by ``|S|!`` to keep it an integer.

    The recurrence ``|S| P(S) = v(S) + sum of P(S - i)`` depends only on bitmasks smaller than S.
    """
    player_bits = F.lit([1 << player for player in range(num_players)])

    def append_potential(acc: Column, coalition: Column) -> Column:
        members = F.filter(player_bits, lambda bit: coalition.bitwiseAND(bit) != 0)
        leave_one_out_sum = _array_sum(
            F.transform(members, lambda bit: acc[coalition - bit])
        )
        scaled_value = F.factorial(F.size(members) - 1) * coalition_values[coalition]
        return F.array_append(acc, scaled_value + leave_one_out_sum)

    return F.aggregate(
        _range_array(1, 2**num_players),
        F.array(F.lit(0).cast("long")),
        append_potential,
    )


def _explode_filter_steps(parts_df: DataFrame, letters: str) -> DataFrame:
    """Explode by order and step, adding bitmasks of the current ``filter`` and those ``before`` it."""
    orders = " ".join(map("".join, itertools.permutations(letters)))

    def to_bitmask(letter: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1), F.position(letter, F.lit(letters)) - 1
        )

    orders_df = parts_df.withColumn(
        "filter_order", F.explode(F.split(F.lit(orders), " "))
    )
    masks_df = orders_df.withColumn(
        "bits", F.transform(F.split("filter_order", ""), to_bitmask)
    )
    steps_df = masks_df.select("*", F.posexplode("bits").alias("earlier", "filter"))
    prior_mask = _array_sum(F.slice("bits", 1, F.col("earlier"))).cast("int")
    return steps_df.withColumns({"step": F.col("earlier") + 1, "before": prior_mask})


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    subgroups: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count rows per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``filters`` maps a letter to a failure condition; an order is a string of those letters. The
    counts are ``kept`` (remaining after the step), ``removed`` (dropped by it), ``redundant``
    (failing its filter but already removed) and ``unique_fails`` (failing only its filter). Each
    entry in ``subgroups`` adds a column of that name counting the removed rows that match its
    condition. ``shapley`` is the filter's removed count summed over all orders, which equals its
    Shapley value times the number of orders.

    Null conditions are treated as false, a null part forms its own group, and duplicate rows are
    counted separately. Empty input gives empty output. Only columns referenced by the expressions
    are read, so other columns cannot cause name collisions.
    """
    if not filters or not all(len(name) == 1 and name.isalpha() for name in filters):
        raise ValueError("Name one or more filters, each by a single letter.")
    subgroups, num_filters = subgroups or {}, len(filters)
    values_df = _coalition_values(
        df, list(filters.values()), part, [F.lit(True), *subgroups.values()]
    )
    values = F.col("worths")[0]
    potentials = F.col("potentials")
    potentials_df = with_column_once(
        values_df, "potentials", scaled_potentials(values, num_filters)
    )

    filter_mask = F.col("filter")
    prior_mask = F.col("before")
    full_mask = F.lit(2**num_filters - 1)

    def count_removed(group: int) -> Column:
        return (
            F.col("worths")[group][prior_mask + filter_mask]
            - F.col("worths")[group][prior_mask]
        )

    return _explode_filter_steps(potentials_df, "".join(filters)).select(
        "part",
        "filter_order",
        "step",
        (F.col("size") - values[prior_mask + filter_mask]).alias("kept"),
        count_removed(0).alias("removed"),
        (values[filter_mask] - count_removed(0)).alias("redundant"),
        (values[full_mask] - values[full_mask - filter_mask]).alias("unique_fails"),
        *(count_removed(group).alias(name) for group, name in enumerate(subgroups, 1)),
        (
            potentials[full_mask] - num_filters * potentials[full_mask - filter_mask]
        ).alias("shapley"),
    )


def quality_signals(documents_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and the signals used by ``quality_filters`` for each row.

    Null text is treated as empty. ``is_copy`` is true if a row with a smaller id has the same text,
    so rows tied for the smallest id and rows with a null id are not flagged as duplicates. Text
    digests are shuffled instead of the full texts.
    """
    text = F.col("text")
    texts_df = repartition_if_small(
        documents_df.select(
            "doc_id", "source", F.coalesce(text, F.lit("")).alias("text")
        )
    )
    tokenized_df = texts_df.withColumn(
        "words", F.array_remove(F.split(text, r"[\t-\r ]"), "")
    )
    signals_df = materialize(
        tokenized_df.select(
            "doc_id",
            "source",
            F.size("words").alias("n_words"),
            F.size(F.array_distinct("words")).alias("n_distinct_words"),
            F.length(text).alias("n_chars"),
            F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"),
            text.rlike("[#$%&*|]").alias("has_symbol"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )
    # Including the id in the join key avoids skew from heavily duplicated texts.
    originals_df = signals_df.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    flagged_df = flag_matches(signals_df, originals_df, "is_original")
    is_duplicate = F.col("doc_id").isNotNull() & ~F.col("is_original")
    return flagged_df.withColumn("is_copy", is_duplicate).drop("digest", "is_original")


def quality_filters() -> dict[str, Column]:
    """Return failure conditions: short (A), repetitive (B), uppercase-heavy (C), symbols (D), duplicate (E)."""
    return {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct_words").cast("long")
        < 50 * F.col("n_words").cast("long"),
        "C": 100 * F.col("n_capitals").cast("long") > 2 * F.col("n_chars").cast("long"),
        "D": F.col("has_symbol"),
        "E": F.col("is_copy"),
    }


def audit_corpus(documents_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Run ``audit_filters`` with ``quality_filters`` per source, treating a null source as empty.

    ``good_lost`` and ``toxic_lost`` count removed documents with any row in ``labels_df`` where
    ``quality`` or ``toxic``, respectively, is 1. Missing and null labels count as neither.
    """
    label_flags_df = labels_df.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("is_good"),
        F.max(F.col("toxic") == 1).alias("is_toxic"),
    )
    return audit_filters(
        lookup(quality_signals(documents_df), label_flags_df, ["doc_id"], "left"),
        quality_filters(),
        F.coalesce(F.col("source").cast("string"), F.lit("")),
        {"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")},
    )
