"""Derived tables that jobs query, each refreshed incrementally before it is returned.

If a table's sources are unchanged, a refresh only lists files. Otherwise, only the affected rows
are recomputed and rewritten.
"""

import hashlib
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.functions.dates import utc_day
from paperloom.operators import (
    engagement,
    keywords,
    lookups,
    neighbour_lists,
    profiles,
    stages,
    text_index,
)
from paperloom.operators.item_similarity import item_neighbours
from paperloom.operators.latent_semantics import TermSpace, learn_term_space
from paperloom.operators.neighbour_descent import MIN_LIST_LENGTH
from paperloom.operators.partitioning import lookup, repartition_if_small
from paperloom.operators.vector_index import VectorIndex
from paperloom.operators.vector_search import article_points
from paperloom.schemas import ARTICLE_VECTORS, ARTICLES_RAW, TableSpec
from paperloom.settings import DEFAULT_MODEL
from paperloom.sources.follower import IncrementalTable
from paperloom.sources.scratch import materialize
from paperloom.sources.table import Table
from paperloom.sources.warehouse import Warehouse

# Tune for a larger k than is usually requested, to leave headroom for out-of-distribution queries.
_INDEX_DEPTH = 50


def _get_changed_keys(
    target: IncrementalTable, key_col: str, *sources: tuple[TableSpec, str]
) -> DataFrame | None:
    """Return the distinct keys of the sources' changed rows, or None if all keys need a refresh."""
    changes = [(target.news(source), column) for source, column in sources]
    if any(df is None for df, _ in changes):
        return None
    key_dfs = (df.select(F.col(column).alias(key_col)) for df, column in changes)
    return materialize(reduce(DataFrame.union, key_dfs).distinct())


def _filter_to_changed_keys(
    df: DataFrame, key_col: str, changed_keys: DataFrame | None
) -> DataFrame:
    return (
        df
        if changed_keys is None
        else lookup(df, changed_keys.toDF(key_col), [key_col], "left_semi")
    )


def _is_unchanged(target: IncrementalTable, source: TableSpec) -> bool:
    changes = target.news(source)
    return changes is not None and changes.isEmpty()


# Lookups by key and time

# Maps each clustered copy to its source and the columns its ``bucket`` and ``day`` derive from.
_CLUSTERED_COPIES = {
    schemas.ARCHIVE_KEYS.name: (ARTICLES_RAW, {"bucket": "id"}),
    schemas.INTERACTION_KEYS.name: (schemas.INTERACTIONS, {"bucket": "id"}),
    schemas.USER_KEYS.name: (schemas.APP_USERS, {"bucket": "id"}),
    schemas.SILVER_KEYS.name: (schemas.ARTICLES_SILVER, {"bucket": "id"}),
    schemas.ANSWER_KEYS.name: (schemas.ANSWER_RECEIPTS, {"bucket": "id"}),
    schemas.MATCH_KEYS.name: (schemas.QUERY_MATCHES, {"bucket": "article_id"}),
    schemas.KEYWORDS_BY_ID.name: (ARTICLES_RAW, {"bucket": "id"}),
    schemas.ARTICLES_BY_ID.name: (ARTICLES_RAW, {"bucket": "id"}),
    schemas.VECTORS_BY_ID.name: (ARTICLE_VECTORS, {"bucket": "article_id"}),
    schemas.INTERACTIONS_BY_USER.name: (
        schemas.INTERACTIONS,
        {"bucket": "user_id", "day": "event_time"},
    ),
    schemas.JOB_LOGS_BY_TIME.name: (schemas.JOB_LOGS, {"day": "logged_at"}),
}


def clustered_copy(warehouse: Warehouse, spec: TableSpec, owner: str = "") -> DataFrame:
    """Refresh and return a copy of a table clustered for ``lookups`` by key or time.

    Tables support one writer at a time, so a stream that may run concurrently with other users of
    the copy passes its name as ``owner`` to get a dedicated copy.
    """
    source, source_cols = _CLUSTERED_COPIES[spec.name]
    if owner:
        spec = replace(spec, name=f"{spec.name}_for_{owner}")
    transforms = {"bucket": lookups.bucket_of, "day": utc_day}
    cluster_cols = {
        name: transforms[name](F.col(column)) for name, column in source_cols.items()
    }
    target = IncrementalTable(warehouse, spec, source)
    table = target.table
    source_rows = target.read(source)
    if target.is_current:
        return table.read()
    if (appended := target.news(source, merged_too=False)) is not None:
        table.append(appended.withColumns(cluster_cols), target.label())
    elif (changes := target.news(source)) is not None:
        upserts = source_rows.join(changes, list(source.key), "left_semi")
        table.merge(upserts.withColumns(cluster_cols), target.label())
    else:
        table.replace(source_rows.withColumns(cluster_cols), target.label())
    return table.read()


def lookup_by_key(
    warehouse: Warehouse, spec: TableSpec, keys: DataFrame, owner: str = ""
) -> DataFrame:
    """Look up a single column of keys in a ``clustered_copy``, reading only their buckets."""
    _, source_cols = _CLUSTERED_COPIES[spec.name]
    return lookups.filter_by_keys(
        clustered_copy(warehouse, spec, owner), keys.toDF(source_cols["bucket"])
    )


def find_unarchived_articles(warehouse: Warehouse, articles: DataFrame) -> DataFrame:
    """Return the articles whose ``id`` is not in the archive."""
    archived = lookup_by_key(warehouse, schemas.ARCHIVE_KEYS, articles.select("id"))
    return articles.join(archived, "id", "left_anti")


def insert_missing(
    warehouse: Warehouse, keys_spec: TableSpec, df: DataFrame, label: str = ""
) -> DataFrame:
    """Insert rows with new keys into the source table of the clustered copy ``keys_spec``.

    Like ``Table.insert_missing``, but keys must be non-null. String keys arrive unordered, so range
    pruning does not help; only the buckets for the keys in ``df`` are read instead.
    """
    source, source_cols = _CLUSTERED_COPIES[keys_spec.name]
    table = warehouse.table(source)
    if table.exists():
        df = materialize(df)
        existing = lookup_by_key(warehouse, keys_spec, df.select(source_cols["bucket"]))
        df = df.join(existing, list(source.key), "left_anti")
    return table.append(df, label)


# Keywords and gold


def update_term_counts(
    table: Table, archive: DataFrame, changed_ids: DataFrame | None, label: str = ""
) -> None:
    """Sync term counts with the archive for ``changed_ids``, or for all ids if it is None."""
    valid_articles, _ = stages.validate_archive(
        _filter_to_changed_keys(archive, "id", changed_ids)
    )
    existing = (
        _filter_to_changed_keys(table.read(), "id", changed_ids)
        if table.exists()
        else None
    )
    table.merge(keywords.changed_counts(valid_articles, existing), label)


def _term_frequencies(warehouse: Warehouse) -> DataFrame:
    target = IncrementalTable(warehouse, schemas.TERM_FREQUENCIES, schemas.TERM_COUNTS)
    if not target.is_current:
        if (changes := target.news(schemas.TERM_COUNTS)) is not None:
            target.table.append(keywords.frequency_deltas(changes), target.label())
        else:
            empty_terms = F.array().cast(schemas.STRINGS)
            counts = target.read(schemas.TERM_COUNTS).withColumn("former", empty_terms)
            target.table.replace(keywords.frequency_deltas(counts), target.label())
    return target.table.read()


def rank_keywords(warehouse: Warehouse) -> DataFrame:
    """``(id, keywords_extracted)`` by the stored counts; no text is read.

    A new article shifts the rarity of every term, so all lists are ranked again, but only those
    that come out differently are written.
    """
    target = IncrementalTable(warehouse, schemas.ARTICLE_KEYWORDS, schemas.TERM_COUNTS)
    table = target.table
    if not target.is_current:
        frequencies = _term_frequencies(warehouse)
        keyword_lists = keywords.from_counts(
            target.read(schemas.TERM_COUNTS), frequencies
        )
        table.merge(
            keyword_lists.join(table.read(), keyword_lists.columns, "left_anti"),
            target.label(),
        )
    return table.read()


def article_keywords(warehouse: Warehouse) -> DataFrame:
    """Refresh the term counts and return the extracted keywords for every valid article."""
    target = IncrementalTable(warehouse, schemas.TERM_COUNTS, ARTICLES_RAW)
    if not target.is_current:
        changed_ids = _get_changed_keys(target, "id", (ARTICLES_RAW, "id"))
        update_term_counts(
            target.table, target.read(ARTICLES_RAW), changed_ids, target.label()
        )
    return rank_keywords(warehouse)


def keyword_tables(warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``article_keywords`` with the underlying term counts and frequency deltas."""
    keyword_lists = article_keywords(warehouse)
    return (
        keyword_lists,
        warehouse.read(schemas.TERM_COUNTS),
        _term_frequencies(warehouse),
    )


def refresh_gold(
    warehouse: Warehouse, incoming_ids: DataFrame | None = None
) -> DataFrame:
    """Recompute gold rows whose article, vectors or stored keywords changed, and return the table.

    Streaming callers pass ``incoming_ids``; otherwise the ids are detected from new source files.
    """
    keyed_sources = [(schemas.ARTICLE_KEYWORDS, "id")]
    if incoming_ids is None:
        keyed_sources += [(ARTICLES_RAW, "id"), (ARTICLE_VECTORS, "article_id")]
    sources = [schemas.DOMAIN_TERMS, *(source for source, _ in keyed_sources)]
    target = IncrementalTable(warehouse, schemas.ARTICLES_GOLD, *sources)
    if target.is_current and incoming_ids is None:
        return target.table.read()

    changed_ids = None
    if _is_unchanged(target, schemas.DOMAIN_TERMS):
        changed_ids = _get_changed_keys(target, "id", *keyed_sources)
    if changed_ids is not None and incoming_ids is not None:
        changed_ids = materialize(changed_ids.union(incoming_ids).distinct())

    def read_affected_rows(copy_spec: TableSpec) -> DataFrame:
        source, _ = _CLUSTERED_COPIES[copy_spec.name]
        return (
            warehouse.read(source)
            if changed_ids is None
            else lookup_by_key(warehouse, copy_spec, changed_ids)
        )

    gold_rows = stages.gold(
        stages.validate_archive(read_affected_rows(schemas.ARTICLES_BY_ID))[0],
        read_affected_rows(schemas.VECTORS_BY_ID),
        target.read(schemas.DOMAIN_TERMS),
        _filter_to_changed_keys(
            target.read(schemas.ARTICLE_KEYWORDS), "id", changed_ids
        ),
    )
    if changed_ids is None:
        target.table.replace(gold_rows, target.label())
    else:
        target.table.merge(changed_ids.join(gold_rows, "id", "left"), target.label())
    return target.table.read()


def gold(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the searchable gold table."""
    article_keywords(warehouse)
    return refresh_gold(warehouse)


# Text indexes


def _merge_postings(target: IncrementalTable, articles: DataFrame) -> None:
    table = target.table
    if table.exists():
        articles = text_index.find_unindexed_articles(articles, table.read())
    table.merge(text_index.sort_for_storage(text_index.index(articles)), target.label())


def text_index_rows(warehouse: Warehouse, recreate: bool = False) -> DataFrame:
    """Refresh and return the archive's text index; ``recreate`` forces a full rebuild."""
    target = IncrementalTable(warehouse, schemas.TEXT_INDEX, ARTICLES_RAW)
    archive = target.read(ARTICLES_RAW)
    if recreate:
        postings = text_index.sort_for_storage(text_index.index(archive))
        return target.table.replace(postings, target.label())
    if not target.is_current:
        changed_ids = _get_changed_keys(target, "id", (ARTICLES_RAW, "id"))
        _merge_postings(target, _filter_to_changed_keys(archive, "id", changed_ids))
    return target.table.read()


def gold_text_index(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the gold table's text index, without refreshing gold itself.

    Articles deleted from gold are reindexed with no text.
    """
    target = IncrementalTable(warehouse, schemas.GOLD_TEXT_INDEX, schemas.ARTICLES_GOLD)
    if not target.is_current:
        texts = target.read(schemas.ARTICLES_GOLD).select("id", *text_index.FIELDS)
        if (
            changed_ids := _get_changed_keys(
                target, "id", (schemas.ARTICLES_GOLD, "id")
            )
        ) is not None:
            texts = changed_ids.join(
                _filter_to_changed_keys(texts, "id", changed_ids), "id", "left"
            )
        elif target.table.exists():
            indexed_ids = text_index.indexed_ids(target.table.read())
            deleted_ids = indexed_ids.join(texts, "id", "left_anti")
            texts = texts.unionByName(deleted_ids, allowMissingColumns=True)
        _merge_postings(target, texts)
    return target.table.read()


# Vector indexes


def update_index(
    table: Table,
    points: DataFrame,
    scope_filter: Callable[[DataFrame], DataFrame],
    label: str = "",
) -> None:
    """Replace the index members selected by ``scope_filter`` with ``points`` in a single write.

    Members whose vectors are unchanged are left in place.
    """
    if not table.exists():
        table.merge(VectorIndex.build(points, _INDEX_DEPTH).to_rows(), label)
        return
    index = VectorIndex.from_rows(table.read())
    key_cols = ["model", "id"]
    hashed_points = points.withColumn("digest", F.xxhash64("vector"))
    upserts = hashed_points.join(index.members, [*key_cols, "digest"], "left_anti")
    deleted_keys = materialize(
        scope_filter(index.members)
        .select(*key_cols)
        .join(points, key_cols, "left_anti")
    )
    pruned_index = replace(
        index, members=index.members.join(deleted_keys, key_cols, "left_anti")
    )
    changes = pruned_index.changes_for(upserts, _INDEX_DEPTH).to_rows()
    tombstones = deleted_keys.withColumn("role", F.lit("member"))
    table.merge(changes.unionByName(tombstones, allowMissingColumns=True), label)


def _refresh_vector_index(
    target: IncrementalTable,
    source: TableSpec,
    key_col: str,
    to_points: Callable[[DataFrame], DataFrame],
) -> VectorIndex:
    if not target.is_current:
        changed_ids = _get_changed_keys(target, "id", (source, key_col))
        points = to_points(
            _filter_to_changed_keys(
                repartition_if_small(target.read(source)), key_col, changed_ids
            )
        )
        update_index(
            target.table,
            points,
            lambda members: _filter_to_changed_keys(members, "id", changed_ids),
            target.label(),
        )
    return VectorIndex.from_rows(target.table.read())


def vector_index(warehouse: Warehouse, recreate: bool = False) -> VectorIndex:
    """Sync the vector index with the valid article vectors and return it.

    ``recreate`` rebuilds the index, retraining its cells and codes.
    """
    target = IncrementalTable(warehouse, schemas.VECTOR_INDEX, ARTICLE_VECTORS)
    if recreate:
        points = article_points(repartition_if_small(target.read(ARTICLE_VECTORS)))
        index_rows = VectorIndex.build(points, _INDEX_DEPTH).to_rows()
        return VectorIndex.from_rows(target.table.replace(index_rows, target.label()))
    return _refresh_vector_index(target, ARTICLE_VECTORS, "article_id", article_points)


def profile_index(
    warehouse: Warehouse, as_of: datetime, model: str = DEFAULT_MODEL
) -> VectorIndex:
    """Refresh and return the index of the ``serving_profiles`` that have a non-zero vector.

    The index covers ``model`` and all previously requested models. A new model is indexed in full.
    """
    serving_profiles(warehouse, as_of)
    target = IncrementalTable(
        warehouse, schemas.PROFILE_INDEX, schemas.SERVING_PROFILES
    )
    table = target.table
    indexed_models = (
        list(VectorIndex.from_rows(table.read()).codebooks.value)
        if table.exists()
        else []
    )

    def to_points(df: DataFrame) -> DataFrame:
        return profiles.profile_points(
            df.filter(F.col("embedding_model").isin(model, *indexed_models))
        )

    if model in indexed_models:
        return _refresh_vector_index(
            target, schemas.SERVING_PROFILES, "user_id", to_points
        )
    points = to_points(repartition_if_small(target.read(schemas.SERVING_PROFILES)))
    if not (target.is_current and points.filter(F.col("model") == model).isEmpty()):
        update_index(table, points, lambda members: members, target.label())
    return VectorIndex.from_rows(table.read())


def _nearest_neighbours(
    warehouse: Warehouse, spec: TableSpec, source: TableSpec, index: VectorIndex, k: int
) -> DataFrame:
    """Return each index member's ``k`` nearest neighbours, excluding itself, from stored lists.

    Each list length is stored in a separate table.
    """
    list_length = max(k, MIN_LIST_LENGTH)
    target = IncrementalTable(
        warehouse, replace(spec, name=f"{spec.name}_{list_length}"), source
    )
    table = target.table
    if not table.exists():
        table.replace(neighbour_lists.all_lists(index, list_length), target.label())
    elif not target.is_current:
        table.merge(
            neighbour_lists.list_changes(index, table.read(), list_length),
            target.label(),
        )
    return neighbour_lists.nearest(table.read(), k)


def related_articles(warehouse: Warehouse, k: int) -> DataFrame:
    """Return the ``k`` nearest neighbours of each article in the ``vector_index``."""
    index = vector_index(warehouse)
    return _nearest_neighbours(
        warehouse, schemas.RELATED_ARTICLES, schemas.VECTOR_INDEX, index, k
    )


def similar_readers(
    warehouse: Warehouse, model: str, k: int, as_of: datetime
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each reader in the ``profile_index`` for ``model``."""
    index = profile_index(warehouse, as_of, model).of_models(model)
    spec = schemas.SIMILAR_USERS
    model_spec = replace(
        spec, name=f"{spec.name}_{hashlib.sha256(model.encode()).hexdigest()[:12]}"
    )
    return _nearest_neighbours(warehouse, model_spec, schemas.PROFILE_INDEX, index, k)


# Readers and encoders


def serving_profiles(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Refresh and return each reader's profile per embedding model, with their latest articles."""
    target = IncrementalTable(
        warehouse, schemas.SERVING_PROFILES, schemas.INTERACTIONS, ARTICLE_VECTORS
    )
    table = target.table
    if target.is_current:
        return table.read()

    changed_articles = _get_changed_keys(
        target, "article_id", (ARTICLE_VECTORS, "article_id")
    )
    stale_readers = None
    if changed_articles is not None and changed_articles.isEmpty():
        stale_readers = _get_changed_keys(
            target, "user_id", (schemas.INTERACTIONS, "user_id")
        )
    events = _filter_to_changed_keys(
        target.read(schemas.INTERACTIONS), "user_id", stale_readers
    )
    pairs = materialize(engagement.pair_weights(events))
    existing = table.read()
    if changed_articles is not None:
        outdated = profiles.outdated_readers(
            pairs,
            _filter_to_changed_keys(existing, "user_id", stale_readers),
            changed_articles,
        )
        stale_readers = materialize(outdated)

    articles = article_points(target.read(ARTICLE_VECTORS))
    profile_rows = profiles.for_serving(
        _filter_to_changed_keys(pairs, "user_id", stale_readers), articles
    )
    profile_rows = profile_rows.withColumn("computed_at", F.lit(as_of))
    if stale_readers is None:
        return table.replace(profile_rows, target.label())
    stale_keys = _filter_to_changed_keys(existing, "user_id", stale_readers).select(
        *table.spec.key
    )
    table.merge(
        profile_rows.join(stale_keys, stale_keys.columns, "full"), target.label()
    )
    return table.read()


def pairs_and_neighbours(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return the pair weights for all interactions and the item neighbours derived from them."""
    target = IncrementalTable(warehouse, schemas.ITEM_NEIGHBOURS, schemas.INTERACTIONS)
    pairs = materialize(engagement.pair_weights(target.read(schemas.INTERACTIONS)))
    if not target.is_current:
        target.table.replace(item_neighbours(pairs), target.label())
    return pairs, target.table.read()


def term_space(
    warehouse: Warehouse, articles: DataFrame, retrain: bool = False
) -> TermSpace:
    """Load the text encoder, or train and store it if it is missing or ``retrain`` is set."""
    table = warehouse.table(schemas.TEXT_ENCODER)
    if retrain or not table.exists():
        encoder = learn_term_space(articles)
        table.replace(encoder.to_rows(warehouse.spark))
        return encoder
    return TermSpace.from_rows(table.read())
