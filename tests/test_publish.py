"""Tests for jobs that process submitted JSON, using plain Python parsing as the reference."""

import json
from datetime import UTC, datetime

import pytest

from paperloom import schemas
from paperloom.plans import publish
from tests.helpers import (
    NOW,
    Tables,
    assert_same_rows,
    assert_matches_sql,
    only,
    collect_rows,
)

TEXT_DEFAULTS = {
    **dict.fromkeys("id title abstract publication_date journal doi".split(), ""),
    "source": "manual",
    "pmid": None,
    "arxiv_id": None,
    "language": "en",
    "processing_status": "raw",
}
LIST_KEYS = ("authors", "keywords", "mesh_terms", "references", "arxiv_categories")


def parse_topic_messages(tables, topic):
    """Yield a topic's (message, payload) pairs in ID order; payload is a JSON object or None."""
    for message in sorted(
        tables.rows("topic_messages"), key=lambda row: row["message_id"]
    ):
        if message["topic"] == topic:
            try:
                payload = json.loads(message["msg_value"] or "")
            except ValueError:
                payload = None
            yield message, payload if isinstance(payload, dict) else None


def instant(value):
    try:
        parsed = datetime.fromisoformat(value) if "T" in value else None
    except (TypeError, ValueError):
        return None
    return parsed and (parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC))


def is_int32(value):
    return type(value) is int and -(2**31) <= value < 2**31


def format_sent_at(message):
    return f"{message['sent_at']:%Y-%m-%dT%H:%M:%S.%f}"


@pytest.mark.parametrize("job", [publish.delivery_stats, publish.dedup_by_key])
def test_matches_reference_sql(spark, data, job):
    assert_matches_sql(job, spark, data)


def test_publish_articles(spark, data, out):
    rows = assert_matches_sql(publish.publish_articles, spark, data, out)
    payloads = {
        row["message_id"]: row["msg_value"] for row in data.rows("topic_messages")
    }
    sent = [row for row in rows if row["outcome"] == "sent"]
    assert_same_rows(
        only(data.stored(spark, out, schemas.PUBLISHED_ARTICLES), "key", "value"),
        [
            {"key": row["article_id"], "value": payloads[row["message_id"]]}
            for row in sent
        ],
    )
    quarantined = data.stored(spark, out, schemas.QUARANTINED_SUBMISSIONS)
    assert len(quarantined) == len(rows) - len(sent)
    assert all(row["reason"] for row in quarantined)


def test_size_limit_is_inclusive_and_publishing_is_idempotent(spark, tmp_path, out):
    template = '{"id": "a", "source": "manual", "title": "é", "collected_at": "now", "more": "%s"}'
    padding = 10_485_760 - len((template % "").encode())
    messages = [
        {
            "message_id": extra,
            "topic": "articles.raw",
            "msg_value": template % ("x" * (padding + extra)),
        }
        for extra in (0, 1)
    ]
    tables = Tables.create(
        tmp_path / "data", topic_messages=[{**m, "sent_at": NOW} for m in messages]
    )
    for _ in range(2):
        rows = collect_rows(publish.publish_articles(spark, tables.path, out))
        assert {row["message_id"]: row["outcome"] for row in rows} == {
            0: "sent",
            1: "failed",
        }
    assert len(tables.stored(spark, out, schemas.PUBLISHED_ARTICLES)) == 1


def test_publish_interactions(spark, data, out):
    def to_text(value):
        is_str_or_null = value is None or isinstance(value, str)
        return value if is_str_or_null else json.dumps(value, separators=(",", ":"))

    rows = collect_rows(publish.publish_interactions(spark, data.path, out))
    expected = [
        {
            "message_id": message["message_id"],
            "stamped": "timestamp" not in event,
            "timestamp_text": to_text(event.get("timestamp", format_sent_at(message))),
            **{
                key: to_text(event.get(key))
                for key in ("user_id", "article_id", "action_type")
            },
            "value": {
                **event,
                "timestamp": event.get("timestamp", format_sent_at(message)),
            },
        }
        for message, event in parse_topic_messages(data, "users.interactions")
        if event is not None
    ]
    stored = data.stored(spark, out, schemas.PUBLISHED_INTERACTIONS)
    assert_same_rows(
        only(stored, "key", "value"),
        [{"key": None, "value": row["published_value"]} for row in rows],
    )
    for row in rows:
        row["value"] = json.loads(row.pop("published_value"))
    assert_same_rows(rows, expected)


def test_conform_articles(spark, data):
    def build_expected_row(message, article):
        row = {"message_id": message["message_id"]}
        for key, default in {
            **TEXT_DEFAULTS,
            "collected_at": format_sent_at(message),
        }.items():
            row[key] = article[key] if isinstance(article.get(key), str) else default
        for key in LIST_KEYS:
            value = article.get(key)
            is_valid = isinstance(value, list) and all(
                isinstance(x, str | None) for x in value
            )
            row[key.replace("references", "reference_ids")] = value if is_valid else []
        count = article.get("citations_count")
        return {**row, "citations_count": count if is_int32(count) else 0}

    expected = [
        build_expected_row(*pair)
        for pair in parse_topic_messages(data, "articles.raw")
        if pair[1] is not None
    ]
    assert_same_rows(collect_rows(publish.conform_articles(spark, data.path)), expected)


def test_audit_documents(spark, data):
    type_checks = {
        **{
            key: lambda value: isinstance(value, str)
            for key in TEXT_DEFAULTS.keys() - {"language"}
        },
        **{key: lambda value: isinstance(value, list) for key in LIST_KEYS},
        "citations_count": is_int32,
        "collected_at": instant,
    }
    enums = {
        "source": "pubmed arxiv s2orc manual",
        "processing_status": "raw silver gold error",
    }

    def find_violations(article):
        if article is None:
            yield "", "not_object"
            return
        for key, has_valid_type in type_checks.items():
            if article.get(key) is None:
                if key in ("id", "source", "title", "collected_at"):
                    yield key, "missing"
            elif not has_valid_type(article[key]):
                yield key, "type"
            elif key in enums and article[key] not in enums[key].split():
                yield key, "enum"

    expected = [
        {"message_id": message["message_id"], "field": field, "violation": violation}
        for message, article in parse_topic_messages(data, "articles.raw")
        for field, violation in find_violations(article)
    ]
    assert_same_rows(collect_rows(publish.audit_documents(spark, data.path)), expected)
