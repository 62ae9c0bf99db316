"""Recommendations from implicit-feedback matrix factorisation (Hu, Koren and Volinsky, 2008)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.operators.engagement import PAIR_KEYS
from paperloom.operators.least_squares import fit_implicit_factors
from paperloom.operators.ranking import top_k
from paperloom.operators.recommenders import as_recommendations
from paperloom.operators.vector_index import unseen_neighbours
from paperloom.sources.scratch import materialize


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)


def augment_for_cosine_search(
    queries: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append a dimension to query and item vectors so that all items have the same norm.

    This reduces maximum inner product search to cosine similarity search (Bachrach et al., 2014).
    """
    max_squared_norm = items.agg(F.max(_squared_norm())).first()[0] or 1.0
    item_padding = F.sqrt(max_squared_norm - _squared_norm())
    # A zero query vector scores all items equally, so it can take an arbitrary direction.
    query_padding = (_squared_norm() == 0).cast("double")
    return (
        queries.withColumn("vector", F.array_append("vector", query_padding)),
        items.withColumn("vector", F.array_append("vector", item_padding)),
    )


def recommend(
    pairs: DataFrame,
    k: int,
    rank: int = 32,
    iterations: int = 5,
    regularization: float = 0.3,
    confidence: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """Return each reader's top ``k`` unseen articles by the inner product of their latent factors.

    Confidence grows logarithmically with a pair's weight, so rereading has diminishing returns.
    Candidates come from a vector index. Scores are inner products normalised by their upper bound
    for the reader.
    """

    def factors_to_points(factors: DataFrame) -> DataFrame:
        vector = F.col("vector").cast("array<double>")
        return materialize(factors.select(F.lit("als").alias("model"), "id", vector))

    scored = pairs.select(*PAIR_KEYS, F.col("weight").alias("score")).limit(0)
    if not pairs.isEmpty():
        observed = pairs.withColumn("confidence", confidence * F.log1p("weight"))
        points = map(
            factors_to_points,
            fit_implicit_factors(observed, rank, iterations, regularization, seed),
        )
        neighbours = unseen_neighbours(
            *augment_for_cosine_search(*points), pairs.select(*PAIR_KEYS), k
        )
        scored = as_recommendations(neighbours).select(*PAIR_KEYS, "score")
    reranked = top_k(scored, ["user_id"], [F.desc("score"), "article_id"], k)
    return reranked.select(*PAIR_KEYS, "rank", "score")
