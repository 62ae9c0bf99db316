"""Single-machine reference implementations of the text and vector computations in jobs."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import regex

from paperloom.functions.stemming import fold_to_ascii, stem
from tests.helpers import Tables, group_rows

# English stop words that the index must drop, defined independently of the library's list.
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their then "
    "there these they this to was will with"
).split()


def clean(text: str | None) -> str:
    return "".join(
        c for c in " ".join((text or "").split()) if c >= " " and c != "\x7f"
    )


def terms(text: str | None) -> list[str]:
    return [word.lower() for word in regex.findall(r"[\p{L}\p{N}]+", text or "")]


def trigrams(text: str | None) -> set[str]:
    return {
        f"  {word} "[i : i + 3] for word in terms(text) for i in range(len(word) + 1)
    }


def parse_date(text: str) -> date | None:
    if regex.fullmatch("[0-9]{5,14}", text):
        return date(1970, 1, 1) + timedelta(milliseconds=int(text))
    try:
        is_iso = regex.fullmatch("[0-9]{4}(-[0-9]{2}){0,2}", text)
        return date.fromisoformat(f"{text}-01-01"[:10]) if is_iso else None
    except ValueError:
        return None


def analyse_text(text: str | None) -> list[str]:
    return [fold_to_ascii(stem(word)) for word in terms(text) if word not in STOP_WORDS]


def postings(articles: list[dict]) -> list[dict]:
    return [
        {
            "article_id": row["id"],
            "field": field,
            "term": term,
            "tf": tf,
            "field_length": len(tokens),
        }
        for row in articles
        for field in ("title", "abstract")
        for tokens in [analyse_text(row[field])]
        for term, tf in Counter(tokens).items()
    ]


def best(scores: dict, k: int) -> list[tuple]:
    """Return the top ``k`` ``(id, score)`` pairs, ranked by score to six decimals, then by id."""
    return sorted(
        scores.items(), key=lambda item: (-math.floor(item[1] * 1e6 + 0.5), item[0])
    )[:k]


def bm25(articles: list[dict], queries: list[dict]) -> dict[int, dict[str, float]]:
    index = postings(articles)
    postings_by_term = group_rows(index, "field", "term")
    lengths_by_field = {
        field: list({row["article_id"]: row["field_length"] for row in rows}.values())
        for field, rows in group_rows(index, "field").items()
    }
    scores = {query["query_id"]: Counter() for query in queries}
    for query in queries:
        for field, lengths in lengths_by_field.items():
            mean_length = sum(lengths) / len(lengths)
            for term in set(analyse_text(query["query_text"])):
                matches = postings_by_term.get((field, term), [])
                idf = math.log(
                    1 + (len(lengths) - len(matches) + 0.5) / (len(matches) + 0.5)
                )
                for row in matches:
                    denom = row["tf"] + 1.2 * (
                        0.25 + 0.75 * row["field_length"] / mean_length
                    )
                    scores[query["query_id"]][row["article_id"]] += (
                        idf * row["tf"] * 2.2 / denom
                    )
    return scores


def cosine_similarities(queries: dict, items: dict) -> dict:
    """Return each query's cosine similarity to every item."""
    if not queries or not items:
        return {query: {} for query in queries}
    left, right = (
        np.array(list(side.values()), dtype=float) for side in (queries, items)
    )
    scores = (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
    return {
        query: dict(zip(items, row.tolist())) for query, row in zip(queries, scores)
    }


def vectors_by_model(tables: Tables) -> dict[str, dict[str, np.ndarray]]:
    return {
        model: {row["article_id"]: np.array(row["embedding"]) for row in rows}
        for model, rows in group_rows(
            tables.shared("usable_vectors"), "embedding_model"
        ).items()
    }


def query_cosines(tables: Tables) -> dict[int, dict[str, float]]:
    return {
        query_id: {row["article_id"]: row["similarity"] for row in rows}
        for query_id, rows in group_rows(
            tables.shared("query_similarities"), "query_id"
        ).items()
    }


def exclude_self_matches(scores: dict) -> dict:
    return {
        query: {k: v for k, v in row.items() if k != query}
        for query, row in scores.items()
    }


def assert_valid_neighbours(
    rows: list[dict],
    columns: tuple[str, str, str],
    truth: dict,
    k: int = 10,
    recall: float = 0.9,
) -> None:
    """Assert that top-k lists are complete, exactly scored, sorted and meet the recall target."""
    query_col, item_col, score_col = columns
    neighbours_by_query = group_rows(rows, query_col)
    hits = 0
    assert neighbours_by_query.keys() == {
        query_id for query_id, scores in truth.items() if scores
    }
    for query_id, entries in neighbours_by_query.items():
        scores = truth[query_id]
        ranked_ids = [
            entry[item_col]
            for entry in sorted(entries, key=lambda entry: entry["rank"])
        ]
        assert sorted(entry["rank"] for entry in entries) == list(
            range(1, min(k, len(scores)) + 1)
        )
        assert ranked_ids == [
            key for key, _ in best({key: scores[key] for key in ranked_ids}, k)
        ]
        assert all(
            abs(entry[score_col] - scores[entry[item_col]]) < 1e-9 for entry in entries
        )
        threshold = sorted(scores.values(), reverse=True)[len(entries) - 1] - 1e-6
        hits += sum(entry[score_col] >= threshold for entry in entries)
    assert hits >= recall * len(
        rows
    ), f"only {hits} of {len(rows)} entries are among the best"
