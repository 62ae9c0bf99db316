"""Tests for holdout splits, metrics, trained models and experiments."""

import math
from collections import Counter

import numpy as np
import pytest

from paperloom import schemas
from paperloom.operators.evaluation import METRICS, score_lists
from paperloom.plans import evaluate
from tests.brute_force import best
from tests.helpers import (
    Tables,
    assert_same_rows,
    assert_matches_sql,
    group_rows,
    only,
    collect_rows,
)


@pytest.mark.parametrize(
    "job",
    [
        evaluate.holdout_split,
        evaluate.ranking_metrics,
        evaluate.recommendation_uptake,
        evaluate.rating_errors,
    ],
)
def test_matches_reference_sql(spark, data, job):
    assert_matches_sql(job, spark, data)


def test_ranking_metrics_match_known_values(spark):
    hits_df = spark.sql("SELECT array(1, 3) AS hits, 4 AS relevant")
    at_3, at_5 = score_lists(hits_df, [3, 5]).select(*METRICS).collect()
    assert list(at_3) == pytest.approx([2 / 3, 0.5, 0.703918, 4 / 7], abs=1e-6)
    assert list(at_5) == pytest.approx([0.4, 0.5, 0.585570, 4 / 9], abs=1e-6)


def sides(tables):
    splits = group_rows(tables.expected(evaluate.holdout_split), "split")
    return splits.get("train", []), splits.get("test", [])


def articles_per_user(pairs):
    return {
        user: set(group_rows(rows, "article_id"))
        for user, rows in group_rows(pairs, "user_id").items()
    }


def test_learned_recommendations_beat_popularity_baseline(spark, data):
    train, test = sides(data)
    seen_by_user = articles_per_user(train)
    held_out = group_rows(test, "user_id", "article_id")
    reader_counts = Counter(pair["article_id"] for pair in train)
    rows = collect_rows(evaluate.recommend_learned(spark, data.path))

    recs_by_user = group_rows(rows, "user_id")
    for user, seen in seen_by_user.items():
        unseen = reader_counts.keys() - seen
        recs = sorted(
            recs_by_user.pop(user, []),
            key=lambda row: (-row["score"], row["article_id"]),
        )
        assert [row["rank"] for row in recs] == list(range(1, min(10, len(unseen)) + 1))
        assert len({row["article_id"] for row in recs} & unseen) == len(recs)
    assert not recs_by_user
    for row in rows:
        assert math.isfinite(row["score"])
        assert row["is_hit"] == ((row["user_id"], row["article_id"]) in held_out)
    if len(test) >= 300:
        popular_articles = [
            article for article, _ in best(reader_counts, len(reader_counts))
        ]
        baseline_hits = sum(
            (user, article) in held_out
            for user, seen in seen_by_user.items()
            for article in [item for item in popular_articles if item not in seen][:10]
        )
        assert sum(row["is_hit"] for row in rows) >= 1.3 * baseline_hits


def test_predicted_ratings_beat_mean_baseline(spark, data, out):
    splits = group_rows(data.shared("split_ratings"), "is_test")
    train = splits.get(False, [])
    test = splits.get(True, [])
    rows = collect_rows(evaluate.predict_ratings(spark, data.path, out))

    columns = ("user_id", "article_id", "rating")
    assert_same_rows(only(rows, *columns), only(test, *columns))
    assert all(1 <= row["prediction"] <= 5 for row in rows)
    if len(train) >= 500:
        actual = np.array([row["rating"] for row in rows])
        rmse = np.sqrt(np.mean((actual - [row["prediction"] for row in rows]) ** 2))
        baseline_rmse = np.sqrt(
            np.mean((actual - np.mean([row["rating"] for row in train])) ** 2)
        )
        assert rmse <= 0.9 * baseline_rmse
        [stored_result] = data.stored(spark, out, schemas.EVALUATION_RESULTS)
        assert stored_result["rmse"] == pytest.approx(rmse)


def test_held_out_ratings_do_not_leak_into_predictions(spark, awkward, tmp_path):
    before = collect_rows(evaluate.predict_ratings(spark, awkward.path).drop("rating"))
    held_out = group_rows(before, "user_id", "article_id")
    events = awkward.rows("interactions")
    for event in events:
        if event["rating"] and (event["user_id"], event["article_id"]) in held_out:
            event["rating"] = 6 - event["rating"]
    modified_tables = Tables.create(tmp_path, interactions=events)
    assert_same_rows(
        collect_rows(
            evaluate.predict_ratings(spark, modified_tables.path).drop("rating")
        ),
        before,
    )


def mean_metrics(scores, relevant_by_user, k):
    user_metrics = []
    for user, relevant in relevant_by_user.items():
        hits = [
            rank
            for rank, (key, _) in enumerate(best(scores.get(user, {}), k), 1)
            if key in relevant
        ]
        precision = len(hits) / k
        recall = len(hits) / len(relevant)
        idcg = sum(1 / math.log2(i + 2) for i in range(min(k, len(relevant))))
        f1 = 2 * precision * recall / (precision + recall) if hits else 0
        user_metrics.append(
            [
                precision,
                recall,
                sum(1 / math.log2(rank + 1) for rank in hits) / idcg,
                f1,
            ]
        )
    return np.mean(user_metrics, axis=0).tolist() if user_metrics else [None] * 4
