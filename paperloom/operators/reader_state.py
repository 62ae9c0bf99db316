"""Full reader profiles as keyed streaming state, updated incrementally without reading history.

A signal is a ``(user_id, kind, entry, score, weight, vector)`` row that pre-aggregates a micro-batch
for one reader, so even the most active reader emits only a few. Weights and timestamps never
decrease, so an entry evicted from a list can only return with a new signal. The state therefore
needs no entries beyond those in the lists, and its size is bounded.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paperloom.operators import profiles
from paperloom.operators.engagement import RECENT_ARTICLES
from paperloom.operators.ranking import to_fixed_point, top_k
from paperloom.sources.scratch import materialize

# Maximum list length for each signal kind that carries a candidate list entry.
LIST_LIMITS = {
    "top_domains": profiles.TOP_DOMAINS,
    "top_keywords": profiles.TOP_KEYWORDS,
    "recent_article_ids": RECENT_ARTICLES,
}
TOPIC_LISTS = ("top_domains", "top_keywords")
# Spark config for the ``live_profiles`` stream. A Python worker buffers this many updated profiles
# and their states before returning any of them, regardless of the batch byte limit.
STREAM_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "512"}

_STATE_SCHEMA = (
    "articles bigint, weight double, weighted_sum array<double>, "
    "kinds array<string>, entries array<string>, scores array<bigint>"
)
_PROFILE_SCHEMA = "user_id string, articles_count int, total_weight double, profile_vector array<double>, "
_PROFILE_SCHEMA += ", ".join(f"{name} array<string>" for name in LIST_LIMITS)
_MIN_TIMESTAMP = -(2**63) + 1


def build_reader_signals(
    pairs: DataFrame, archive: DataFrame, domain_terms: DataFrame, articles: DataFrame
) -> DataFrame:
    """Build reader signals from a batch of pairs with ``weight``, ``last_at`` and ``is_new``.

    ``TOPIC_LISTS`` signals carry only a weight delta and must be aggregated by ``topic_totals``.
    """
    article_ids = pairs.select(F.col("article_id").alias("id")).distinct()
    article_keywords = materialize(
        archive.select("id", "keywords").join(article_ids, "id", "left_semi")
    )
    topics = profiles.topic_weights(pairs, article_keywords, domain_terms)
    last_at_micros = F.coalesce(F.unix_micros("last_at"), F.lit(_MIN_TIMESTAMP))
    recency_scores = pairs.select(
        "user_id", F.col("article_id").alias("entry"), last_at_micros.alias("score")
    )
    recent_articles = top_k(
        recency_scores, ["user_id"], [F.desc("score"), "entry"], RECENT_ARTICLES
    ).drop("rank")
    mean_vectors = profiles.profile_vectors(
        pairs, materialize(articles.join(article_ids, "id", "left_semi"))
    )
    signals_by_kind = {
        "recent_article_ids": recent_articles,
        "articles": pairs.groupBy("user_id").agg(F.count_if("is_new").alias("score")),
        "taste": mean_vectors.selectExpr(
            "user_id", "total_weight AS weight", "profile_vector AS vector"
        ),
    }
    signals = topics.toDF("user_id", "kind", "entry", "weight")
    for kind, df in signals_by_kind.items():
        signals = signals.unionByName(
            df.withColumn("kind", F.lit(kind)), allowMissingColumns=True
        )
    return signals


def topic_totals(signals: DataFrame) -> DataFrame:
    """Aggregate a signal stream into running weights for each reader's domains and keywords."""
    topics = signals.filter(F.col("kind").isin(*TOPIC_LISTS)).groupBy(
        "user_id", "kind", "entry"
    )
    return topics.agg(to_fixed_point(F.sum("weight")).alias("score"))


def leading_topics(changed_totals: DataFrame) -> DataFrame:
    """Return the changed totals that are candidates for a reader's top topic lists."""
    max_length = max(LIST_LIMITS[name] for name in TOPIC_LISTS)
    return top_k(
        changed_totals, ["user_id", "kind"], [F.desc("score"), "entry"], max_length
    )


def _update_reader_state(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    article_count, weight, weighted_sum, kinds, entries, scores = state.getOption or (
        0,
        0.0,
        *[[]] * 4,
    )
    candidates = dict(zip(zip(kinds, entries), scores))
    vector_sum = np.array(weighted_sum or 0.0)
    for signal in (
        signal for chunk in chunks for signal in chunk.itertuples(False, None)
    ):
        _, kind, entry, score, weight_delta, mean_vector = signal
        if kind == "erased":
            state.remove()
            return
        if kind == "articles":
            article_count += score
        elif kind == "taste":
            weight = weight + weight_delta
            vector_sum = vector_sum + weight_delta * mean_vector
        else:
            candidates[kind, entry] = max(score, candidates.get((kind, entry), score))

    top_lists = {name: [] for name in LIST_LIMITS}
    for kind, entry in sorted(
        candidates, key=lambda candidate: (-candidates[candidate], candidate)
    ):
        if len(top_lists[kind]) < LIST_LIMITS[kind]:
            top_lists[kind].append(entry)
    state_rows = [
        (kind, entry, candidates[kind, entry])
        for kind in top_lists
        for entry in top_lists[kind]
    ]
    state_columns = ([row[i] for row in state_rows] for i in range(3))
    state.update(
        (article_count, weight, vector_sum.tolist() if weight else [], *state_columns)
    )
    profile = {
        "user_id": key[0],
        "articles_count": article_count,
        "total_weight": weight,
    }
    yield pd.DataFrame(
        [
            {
                **profile,
                "profile_vector": vector_sum / weight if weight else None,
                **top_lists,
            }
        ]
    )


def live_profiles(
    signals: DataFrame, top_topics: DataFrame, erased_ids: DataFrame
) -> DataFrame:
    """Emit the profile of each reader with updates in the ``signals`` or ``top_topics`` streams.

    State is removed for readers in the ``erased_ids`` stream.
    """
    updates = signals.filter(~F.col("kind").isin(*TOPIC_LISTS))
    for stream in (top_topics, erased_ids.withColumn("kind", F.lit("erased"))):
        updates = updates.unionByName(stream, allowMissingColumns=True)
    # A null score would make pandas cast the column to float and lose precision.
    score = F.coalesce("score", F.lit(0)).alias("score")
    updates = updates.select("user_id", "kind", "entry", score, "weight", "vector")
    return updates.groupBy("user_id").applyInPandasWithState(
        _update_reader_state,
        _PROFILE_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
