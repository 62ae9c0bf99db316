"""Tests for the document-to-sequence pipeline on a synthetic corpus with injected defects."""

from collections import Counter

import corpus_pipeline
from paperloom.sources.scratch import materialize
from tests.llm.plain import apply_random_edits, generate_words


def test_each_stage_processes_previous_stage_output(spark, documents):
    words = {
        n: generate_words(n, 150, "ta ri so ne du" if n % 2 else "ка ло ми ну пе")
        for n in range(60)
    }
    clean_texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()}
    unique_text = " ".join(generate_words(99, 150, "ta ri so ne du"))
    dirty_rows = [
        (100, None),
        (101, "12345 !!!"),
        (102, clean_texts[3].upper()),
        (103, " ".join(apply_random_edits(words[5], 1, 2))),
        (104, f"{' '.join(words[7][:70])} {unique_text}"),
        (105, " ".join(words[9][:60] + words[11][:60])),
        (13, clean_texts[13]),
        (None, clean_texts[15]),
    ]
    langs = [f"l{doc_id % 2}" for doc_id in clean_texts] + [None] * len(dirty_rows)
    conflicting_columns = dict.fromkeys(("score", "n_removed", "row"), "kept")
    docs_df = documents(
        [*clean_texts.items(), *dirty_rows], lang=langs, **conflicting_columns
    )
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")

    expected_ids = Counter([*clean_texts, *(key for key, _ in dirty_rows)])
    dtypes = docs_df.dtypes
    for (_, stage), dropped in zip(
        corpus_pipeline.STAGES, [(100, 101), (102, 103, 13), (105,)]
    ):
        docs_df = materialize(stage(spark, docs_df, "unused"))
        rows, expected_ids = docs_df.collect(), expected_ids - Counter(dropped)
        assert (
            docs_df.dtypes == dtypes
            and Counter(row.doc_id for row in rows) == expected_ids
        )
    assert {row.doc_id: row.text for row in rows} == {
        **clean_texts,
        104: unique_text,
        None: clean_texts[15],
    }
    assert all(row.n_chars == len(row.text) for row in rows)
    assert all(conflicting_columns.items() <= row.asDict().items() for row in rows)

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused").collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == expected_ids


def test_empty_input_returns_no_sequences(spark, documents, tmp_path):
    documents([], lang=[]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
