"""Tests for account maintenance, data retention and integrity checks."""

import pytest

from paperloom import schemas
from paperloom.plans import maintain
from tests.helpers import (
    assert_same_rows,
    assert_matches_sql,
    only,
    collect_rows,
    stopped_before_writing,
)


@pytest.mark.parametrize(
    "job",
    [
        maintain.register_users,
        maintain.update_users,
        maintain.delete_users,
        maintain.apply_retention,
        maintain.orphan_rows,
        maintain.constraint_violations,
        maintain.table_stats,
        maintain.write_article_store,
    ],
)
def test_matches_reference_sql(spark, data, job):
    assert_matches_sql(job, spark, data)


def test_register_users_is_idempotent(spark, awkward, out):
    maintain.register_users(spark, awkward.path, out)
    before = awkward.stored(spark, out, schemas.APP_USERS)
    maintain.register_users(spark, awkward.path, out)
    after = awkward.stored(spark, out, schemas.APP_USERS)

    assert_same_rows(after, before)
    assert (
        len({row["email"] for row in after})
        == len({row["id"] for row in after})
        == len(after)
    )
    quarantined = awkward.stored(spark, out, schemas.QUARANTINED_SIGNUPS)
    assert len(quarantined) == len({row["change_id"] for row in quarantined})
    assert {"not_null:email", "not_null:nom", "max_length:nom"} <= {
        row["reason"] for row in quarantined
    }


def test_update_users_is_idempotent(spark, awkward, out):
    maintain.update_users(spark, awkward.path, out)
    assert_matches_sql(maintain.update_users, spark, awkward, out)
    assert_same_rows(
        only(awkward.stored(spark, out, schemas.APP_USERS), "id", "last_login"),
        only(awkward.rows("app_users"), "id", "last_login"),
    )


def test_delete_users_resumes_after_interruption(spark, awkward, out):
    with stopped_before_writing(schemas.RECOMMENDATION_LOGS):
        maintain.delete_users(spark, awkward.path, out)
    remaining = assert_matches_sql(maintain.delete_users, spark, awkward, out)

    retained_ids = {
        row["id"] for row in remaining if row["table_name"] == "interactions"
    }
    assert_same_rows(
        awkward.stored(spark, out, schemas.INTERACTIONS),
        [row for row in awkward.rows("interactions") if row["id"] in retained_ids],
    )


def test_apply_retention_is_idempotent(spark, awkward, out):
    first_run = collect_rows(maintain.apply_retention(spark, awkward.path, out))
    second_run = collect_rows(maintain.apply_retention(spark, awkward.path, out))
    assert sum(row["expired"] for row in first_run) > 0
    assert_same_rows(
        second_run, [{**row, "expired": 0} for row in first_run if row["kept"]]
    )


def test_article_store_round_trip(spark, awkward, out):
    maintain.load_article_store(spark, awkward.path, out)
    assert_same_rows(
        awkward.stored(spark, out, schemas.ARTICLE_STORE), awkward.rows("articles_raw")
    )
