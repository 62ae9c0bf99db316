"""Test the conversation trie against a reference implementation. All chat turns are synthetic."""

import heapq
import random

import pytest
from pyspark.sql import functions as F

from paperloom.llm import prefix_trie as module
from paperloom.llm.prefix_trie import prefix_trie
from paperloom.llm.spilling_queue import FAN_IN, SpillingQueue
from tests.llm import plain

SCHEMA = "conv_id long, turn long, role string, text string"


def collect_trie_nodes(spark, rows, conversations_df=None) -> list[tuple]:
    turns_df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    conflicting_cols_df = turns_df.withColumns(
        dict.fromkeys(("depth", "node", "words", "count"), F.lit("x"))
    )
    return sorted(
        map(tuple, prefix_trie(conflicting_cols_df, conversations_df).collect())
    )


def skewed_rows() -> list[tuple]:
    """Generate a common first turn, many duplicates, and long chats diverging at varying depths."""
    rng = random.Random(0)
    conversations = [
        ["hello", *rng.choices("a bb c".split(), k=n % 7)] for n in range(150)
    ]
    conversations += [["same again", "yes"]] * 120
    conversations += [
        [f"step {n}" for n in range(depth)] + [f"x{depth}"] * 150
        for depth in (0, 5, 37, 190)
    ]
    return [
        (i - 9, *turn)
        for i, texts in enumerate(conversations)
        for turn in make_turns(texts)
    ]


def make_turns(texts: list[str]) -> list[tuple]:
    return [
        (turn, ("user", "assistant")[turn % 2], text) for turn, text in enumerate(texts)
    ]


def test_trie_matches_hand_computed_example(spark):
    conversations = {
        7: ["hi there", "yes"],
        10: ["hi there", "no"],
        9: ["hi there", "yes"],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, texts in conversations.items()
        for turn in make_turns(texts)
    ]
    assert [node[:7] for node in collect_trie_nodes(spark, rows)] == [
        (7, 0, None, 3, 1, 2, 5),
        (7, 1, 7, 3, 2, 2, 5),
        (7, 2, 7, 2, 0, 1, 1),
        (10, 2, 7, 1, 0, 1, 0),
    ]


def test_skewed_trie_matches_reference_with_bounded_shards(
    spark, cluster_like, monkeypatch
):
    rows = skewed_rows()
    original_sweep = module._swept
    max_shard_sizes = []

    def sweep_spy(nodes_df, spill_dir):
        max_shard_sizes.append(
            nodes_df.groupBy("shard").count().agg(F.max("count")).first()[0]
        )
        return original_sweep(nodes_df, spill_dir)

    monkeypatch.setattr(module, "_swept", sweep_spy)
    monkeypatch.setattr(module, "QUEUE_CAPACITY", 3)
    assert collect_trie_nodes(spark, rows) == plain.trie_nodes(
        plain.conversations(rows)
    )
    assert (
        len(max_shard_sizes) == 3
        and 1 < min(max_shard_sizes)
        and max(max_shard_sizes) < 1.2 * len(rows) ** (2 / 3)
    )


def test_edge_case_rows_match_reference(spark):
    long_text = "many words\t" * 300_000
    rows = [
        *[(1, None, None, None), (1, 0, "", ""), (2, 5, "", None), (2, 9, None, "")],
        *[
            (3, 0, "user", "b"),
            (3, 0, "user", "a"),
            (3, 0, "user", "a"),
            (3, 0, "bot", "z"),
        ],
        *[
            (4, 0, "bot", "z"),
            (4, 1, "user", "a"),
            (4, 2, "user", "a"),
            (4, 3, "user", "b"),
        ],
        *[(5, 0, "ab", "c"), (6, 0, "a", "bc"), (7, 0, "a b", ""), (8, 0, "a", "b ")],
        *[
            (9, 0, "user", long_text),
            (10, 0, "user", long_text),
            (11, 0, "user", long_text + "."),
        ],
        (None, 0, "user", "of no conversation"),
    ]
    conversations_df = spark.createDataFrame(
        [(-1,), (1,), (12,), (12,), (None,)], "conv_id int"
    )
    conversations = plain.conversations(rows) | {-1: (), 12: ()}
    assert collect_trie_nodes(spark, rows, conversations_df) == plain.trie_nodes(
        conversations
    )


def test_empty_input_has_no_root_node(spark):
    assert collect_trie_nodes(spark, []) == []


@pytest.mark.parametrize("capacity", [1, 7, 2_000, 10_000])
def test_queue_matches_heapq_and_deletes_spill_files(tmp_path, capacity):
    rng, heap, now = random.Random(capacity), [], 0
    with SpillingQueue(tmp_path.as_uri(), capacity) as queue:
        for _ in range(min(300 * capacity, 6_000)):
            entry = (now + rng.randint(1, 900), rng.randbytes(1), rng.randrange(3))
            queue.push(entry)
            heapq.heappush(heap, entry)
            now += rng.random() < 0.1
            expected = [
                heapq.heappop(heap) for _ in range(sum(item[0] <= now for item in heap))
            ]
            assert list(queue.pop_through((now,))) == expected
        assert any(tmp_path.iterdir()) == (capacity < 6_000)
        assert list(queue.pop_through((now + 900,))) == sorted(heap)
    assert not any(tmp_path.iterdir())


def test_spill_file_count_is_bounded_and_consumed_files_are_deleted(tmp_path):
    rng, peak_file_count = random.Random(0), 0
    entries = [
        (rng.randrange(500), rng.randbytes(1)) for _ in range(3 * 5 * FAN_IN**2 + 99)
    ]
    with SpillingQueue(tmp_path.as_uri(), 5) as queue:
        for entry in entries:
            queue.push(entry)
            peak_file_count = max(peak_file_count, len(list(tmp_path.iterdir())))
        assert list(queue.pop_through((500,))) == sorted(entries)
        assert not any(tmp_path.iterdir())
    assert FAN_IN < peak_file_count < 3 * FAN_IN


def test_failed_attempt_deletes_only_its_own_spill_files(tmp_path):
    entries = [(i,) for i in range(100)]
    with SpillingQueue(tmp_path.as_uri(), 3) as other_queue:
        with pytest.raises(RuntimeError), SpillingQueue(
            tmp_path.as_uri(), 3
        ) as failing_queue:
            for entry in reversed(entries):
                other_queue.push(entry)
                failing_queue.push(entry)
            raise RuntimeError("stopped by the test")
        assert list(other_queue.pop_through((100,))) == entries
        assert not any(tmp_path.iterdir())
