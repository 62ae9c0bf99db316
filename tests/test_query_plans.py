"""Query plan tests for column pruning, predicate pushdown, repeated evaluation and shuffles."""

import re

import pytest

from paperloom import schemas
from paperloom.operators import stages, text_index
from paperloom.plans import collect, publish, report, search
from paperloom.session import session_settings
from paperloom.sources.warehouse import Warehouse


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(job) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            job(spark, sample.path).explain()
        return capsys.readouterr().out

    return explain


def columns_read(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_popular_articles_pushes_down_filter_and_prunes_columns(plan_of):
    plan = plan_of(report.popular_articles)
    assert "PushedFilters: [In(action_type" in plan
    assert columns_read(plan) == [["user_id", "article_id", "action_type", "rating"]]


def test_filter_articles_prunes_embedding_and_text_columns(plan_of):
    scanned_columns = sum(columns_read(plan_of(report.filter_articles)), [])
    assert not {"embedding", "title", "abstract"} & set(scanned_columns)


def test_per_user_ranking_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(report.recent_interactions)
    )


def test_conform_articles_parses_json_once(plan_of):
    assert plan_of(publish.conform_articles).count("from_json") == 1


def test_pubmed_details_evaluates_parser_udf_once(plan_of):
    assert plan_of(collect.pubmed_details).count("ArrowEvalPython") == 1


def test_small_query_set_scores_vectors_without_shuffle(plan_of):
    assert "Exchange" not in plan_of(search.cosine_top_k).split("MapInArrow")[1]


def test_text_indexing_does_not_shuffle(spark, capsys):
    articles_df = spark.range(9).selectExpr(
        "id", "string(id) AS title", "'a b' AS abstract"
    )
    text_index.sort_for_storage(text_index.index(articles_df)).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_gold_stage_shuffles_embeddings_once(spark, sample, capsys):
    specs = (schemas.ARTICLES_RAW, schemas.ARTICLE_VECTORS, schemas.DOMAIN_TERMS)
    articles_df, vectors_df, terms_df = map(Warehouse(spark, sample.path).read, specs)
    keywords_df = articles_df.selectExpr("id", "keywords AS keywords_extracted")
    stages.gold(articles_df, vectors_df, terms_df, keywords_df).explain("formatted")
    exchange_inputs = re.findall(
        r"\) \w*Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert sum("embedding#" in columns for columns in exchange_inputs) == 1
