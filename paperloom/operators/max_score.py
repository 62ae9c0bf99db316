"""Top-k article retrieval by a sum over query terms, pruning non-competitive postings.

This implements MaxScore (Turtle and Flood, 1995) with joins. Each term's top postings, its champion
list, give a search a score threshold. Its terms are then ordered by maximum contribution. An
article can only qualify if its strongest term, plus the upper bounds of all weaker terms, reaches
the threshold. Terms for which every posting can qualify are essential and are scanned in full, as
are terms with fewer postings than those. The others, usually common terms, are only looked up for
the remaining candidates. A term therefore costs a search about min(postings, candidates).

The joins shuffle one row per search and matched posting, which suits a bounded number of searches.
Larger batches are handled by ``sharded_sums``, which applies the same pruning inside tasks.

``impacts`` has one ``(term, article_id, impact)`` row for each term's contribution to an article's
score, which must be positive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperloom.functions.matrices import TIE_MARGIN
from paperloom.operators.partitioning import lookup
from paperloom.operators.ranking import top_scores
from paperloom.operators.sharded_sums import top_sharded_sums
from paperloom.sources.scratch import materialize

# A term's postings are split into up to this many impact tiers, so a search joins only the top ones.
NUM_TIERS = 32
# Maximum number of searches handled by the join-based strategy.
MAX_JOINED_SEARCHES = 512

_PAIR_KEYS = ("search", "article_id")


def _weighted_impact() -> Column:
    return (F.col("weight") * F.col("impact")).alias("score")


def _sum_scores(partial_scores: DataFrame) -> DataFrame:
    return partial_scores.groupBy(*_PAIR_KEYS).agg(F.sum("score").alias("score"))


def _rescore_candidates(
    candidates: DataFrame, unscored_terms: DataFrame, impacts: DataFrame, k: int
) -> DataFrame:
    """Add ``unscored_terms`` to the candidates' scores and return the top ``k`` per search."""
    partial_scores = materialize(candidates.select(*_PAIR_KEYS, "score"))
    candidate_terms = lookup(
        partial_scores.drop("score"),
        unscored_terms.select("search", "term", "weight"),
        ["search"],
    )
    term_scores = lookup(candidate_terms, impacts, ["term", "article_id"]).select(
        *_PAIR_KEYS, _weighted_impact()
    )
    return top_scores(
        _sum_scores(partial_scores.union(term_scores)), ["search"], "article_id", k
    )


def _plan_term_scans(
    query_terms: DataFrame, thresholds: DataFrame, k: int
) -> DataFrame:
    """Plan how each search scans each of its terms, given its score threshold (``bar``).

    A term is either scanned in full (``is_read``) or yields only postings with at least the
    ``needed`` impact. An article remains a candidate if fully scanned terms sum to ``enough``.
    """
    search_window = Window.partitionBy("search")
    weaker_terms_window = search_window.orderBy("best", "term").rowsBetween(
        Window.unboundedPreceding, -1
    )
    weaker_bound = F.sum("best").over(weaker_terms_window)
    threshold = F.col("bar") - TIE_MARGIN
    shortfall = F.greatest(threshold - F.coalesce(weaker_bound, F.lit(0.0)), F.lit(0.0))
    essential_postings = F.sum(
        F.when(F.col("needed") == 0, F.col("postings")).otherwise(0)
    ).over(search_window)
    unscanned_bound = F.sum(
        F.when(F.col("is_read"), 0.0).otherwise(F.col("best"))
    ).over(search_window)
    return (
        query_terms.join(thresholds, "search", "left")
        .fillna({"bar": 0.0})
        .withColumn("best", F.col("weight") * F.col("ceiling"))
        .withColumns(
            {"needed": shortfall / F.col("weight"), "is_weakest": weaker_bound.isNull()}
        )
        .withColumn("is_read", F.col("postings") <= k + essential_postings)
        .withColumn("enough", threshold - unscanned_bound)
        .withColumn("needed", F.when(F.col("is_read"), 0.0).otherwise(F.col("needed")))
    )


def _match_postings(
    plans: DataFrame, champions: DataFrame, impacts: DataFrame, k: int
) -> DataFrame:
    """Return one row per search and posting with at least the ``needed`` impact.

    An article with only the weakest term cannot beat that term's champion list, so the list suffices.
    """

    def impact_tier(impact_col: str) -> Column:
        num_tiers = F.least(F.lit(NUM_TIERS), F.floor(F.col("postings") / k))
        return F.floor(F.col(impact_col) / F.col("ceiling") * num_tiers)

    use_champions = F.col("is_weakest") & ~F.col("is_read")
    plan_cols = ("weight", "is_read", "enough")
    viable_plans = plans.filter("needed <= ceiling")
    scan_plans = viable_plans.filter(~use_champions)
    min_impacts = scan_plans.groupBy("term", "ceiling", "postings").agg(
        F.min("needed").alias("least")
    )
    eligible_postings = lookup(impacts, min_impacts, ["term"]).filter("impact >= least")
    tiered_postings = eligible_postings.select(
        "term", impact_tier("impact").alias("tier"), "article_id", "impact"
    )
    tiers = F.explode(F.sequence(impact_tier("needed"), impact_tier("ceiling"))).alias(
        "tier"
    )
    tiered_terms = scan_plans.select("search", "term", "needed", *plan_cols, tiers)
    scan_matches, champion_matches = (
        df.filter("impact >= needed").select(*_PAIR_KEYS, "impact", *plan_cols)
        for df in (
            lookup(tiered_postings, tiered_terms, ["term", "tier"]),
            lookup(viable_plans.filter(use_champions), champions, ["term"]),
        )
    )
    return scan_matches.union(champion_matches)


def top_weighted_sums(query_terms: DataFrame, impacts: DataFrame, k: int) -> DataFrame:
    """Return the exact ``top_scores`` of all weighted sums as ``(search, article_id, rank, score)``.

    ``query_terms`` has one ``(search, term, weight)`` row per distinct term of a search. Weights must
    be at least 1 and, unless all are 1, impacts must be multiples of 1e-6, so that a term ranks its
    articles the same under any weight. ``impacts`` is read several times and should be cheap to read.
    """
    num_searches = query_terms.select("search").distinct().count()
    if num_searches > MAX_JOINED_SEARCHES:
        return top_sharded_sums(query_terms, impacts, k, num_searches)
    champions = materialize(top_scores(impacts, ["term"], "article_id", k, "impact"))
    term_stats = impacts.groupBy("term").agg(
        F.count("*").alias("postings"), (F.max("impact") + TIE_MARGIN).alias("ceiling")
    )
    champion_scores = _sum_scores(
        lookup(query_terms, champions, ["term"]).select(*_PAIR_KEYS, _weighted_impact())
    )
    seed_candidates = top_scores(champion_scores, ["search"], "article_id", 2 * k)
    seed_top_k = _rescore_candidates(
        seed_candidates.withColumn("score", F.lit(0.0)), query_terms, impacts, k
    )
    thresholds = seed_top_k.filter(F.col("rank") == k).select(
        "search", F.col("score").alias("bar")
    )
    plans = materialize(
        _plan_term_scans(lookup(query_terms, term_stats, ["term"]), thresholds, k)
    )

    scanned_score = F.sum(
        F.when(F.col("is_read"), _weighted_impact()).otherwise(0.0)
    ).alias("score")
    candidates = (
        _match_postings(plans, champions, impacts, k)
        .groupBy(*_PAIR_KEYS, "enough")
        .agg(scanned_score)
    )
    return _rescore_candidates(
        candidates.filter("score >= enough"), plans.filter("NOT is_read"), impacts, k
    )


def top_sums(searches: DataFrame, impacts: DataFrame, k: int) -> DataFrame:
    """Run ``top_weighted_sums`` with unit weights on sorted arrays of distinct ``terms``."""
    query_terms = searches.select(
        F.col("terms").alias("search"),
        F.explode("terms").alias("term"),
        F.lit(1.0).alias("weight"),
    )
    return top_weighted_sums(query_terms, impacts, k).withColumnRenamed(
        "search", "terms"
    )
