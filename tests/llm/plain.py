"""Naive reference implementations of the corpus operators, plus synthetic text generators."""

import hashlib
import itertools
import random
import re
import string
from collections import defaultdict

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0d]+", text.translate(_LOWER) if lower else text)


def generate_words(
    seed: int, count: int, syllables: str = "ka lo mi nu pe ra si to vu zé"
) -> list[str]:
    """Generate synthetic words of one to four random syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count)]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random replacements, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for i in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"edit{seed}x{i}"] * rng.randint(0, 1)
    return words


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(text, lower=True)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def similar_pairs(texts: dict, width: int = 5, threshold_pct: int = 75) -> dict:
    """Return Jaccard similarities that meet the threshold, keyed by ``(smaller_id, larger_id)``."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    pairs = {}
    for left, right in itertools.combinations(sorted(shingle_sets), 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        if min_size and 100 * min_size >= threshold_pct * max_size:
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                pairs[left, right] = overlap / (min_size + max_size - overlap)
    return pairs


def connected_components(texts: dict, width: int = 5, threshold_pct: int = 75) -> dict:
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in similar_pairs(texts, width, threshold_pct):
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {doc_id: min(component) for doc_id, component in components.items()}


def remove_duplicate_spans(texts: dict, window: int = 50) -> dict:
    """Return each text's words, dropping windows that also occur in a text with a smaller id."""
    first_doc_by_span, removed = {}, defaultdict(set)
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_span.setdefault(
                    " ".join(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed[doc_id].update(range(start, start + window))
    return {
        doc_id: [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed[doc_id]
        ]
        for doc_id, text in texts.items()
    }


def conversations(rows: list[tuple]) -> dict[int, tuple]:
    """Group ``(conv_id, turn, role, text)`` rows by id into ordered ``(role, text)`` turns."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            grouped[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(t[2:] for t in sorted(turns))
        for conv_id, turns in grouped.items()
    }


def trie_nodes(convs: dict[int, tuple]) -> list[tuple]:
    """Build the prefix trie rows by scanning all conversations or prefixes for each node."""
    prefixes = {
        turns[:depth] for turns in convs.values() for depth in range(len(turns) + 1)
    }
    members = {
        p: sorted(k for k, turns in convs.items() if turns[: len(p)] == p)
        for p in prefixes
    }
    parents = [prefix[:-1] for prefix in prefixes if prefix]
    internal_nodes, nodes = set(parents), []
    for prefix, conv_ids in members.items():
        subtree = [node for node in prefixes if node[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if convs[conv_id] == prefix
        )
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                members[prefix[:-1]][0] if prefix else None,
                len(conv_ids),
                parents.count(prefix),
                sum(node not in internal_nodes for node in subtree),
                sum(
                    (len(members[p]) - 1) * len(split_words(p[-1][1]))
                    for p in subtree
                    if p
                ),
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(nodes)
