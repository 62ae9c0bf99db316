"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with two labels.

Chains are concatenated into flat arrays and processed as a batch, one position per time step.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from paperloom.llm.ragged import Ragged, lengths_to_offsets

FEATURE_SLOTS = 1 << 18
TIE_KINDS = 3

# Regularise transitions more strongly than features. Otherwise they over-penalise short label runs.
_TRANSITION_RIDGE = 20


@dataclass(frozen=True)
class Chains:
    """Sequences with hashed ``features`` and an incoming edge type (``ties``) per position."""

    features: Ragged
    ties: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, chains: Iterable[tuple[Sequence[Sequence[str]], Sequence[int]]]
    ) -> "Chains":
        hashes = []
        feature_counts = []
        ties = []
        lengths = []
        for positions, chain_ties in chains:
            hashes.extend(
                zlib.crc32(name.encode()) for names in positions for name in names
            )
            feature_counts.extend(map(len, positions))
            ties.extend(chain_ties)
            lengths.append(len(positions))
        features = Ragged(
            np.array(hashes, np.int64) % FEATURE_SLOTS,
            lengths_to_offsets(np.int64(feature_counts)),
        )
        return cls(
            features, np.array(ties, np.int64), lengths_to_offsets(np.int64(lengths))
        )

    @classmethod
    def of_lists(cls, features: pa.Array, ties: pa.Array) -> "Chains":
        """Build chains from the Arrow list arrays returned by ``to_lists``."""
        ragged_ties = Ragged.of_lists(ties)
        return cls(
            Ragged.of_lists(features.flatten()), ragged_ties.values, ragged_ties.offsets
        )

    def to_lists(self) -> tuple[pa.Array, pa.Array]:
        """Return the features and edge types as Arrow list arrays with one row per chain."""
        ties = Ragged(self.ties, self.offsets).to_lists()
        return pa.ListArray.from_arrays(ties.offsets, self.features.to_lists()), ties

    def steps(self) -> Iterator[np.ndarray]:
        """Yield the flat indices of each time step after the first, skipping finished chains."""
        indices = self.offsets[:-1] + 1
        ends = self.offsets[1:]
        while (is_active := indices < ends).any():
            indices = indices[is_active]
            ends = ends[is_active]
            yield indices
            indices = indices + 1


@dataclass(frozen=True)
class ChainCrf:
    """A CRF: ``weights[f]`` scores label 1; ``transitions[tie, prev, curr]`` scores label pairs."""

    weights: np.ndarray
    transitions: np.ndarray

    def label_scores(self, chains: Chains) -> np.ndarray:
        feature_weights = Ragged(
            self.weights[chains.features.values], chains.features.offsets
        )
        sums = feature_weights.sums(np.float64)
        return np.column_stack([np.zeros(len(sums)), sums])

    def decode(self, chains: Chains) -> np.ndarray:
        """Return each chain's most likely labels using Viterbi; equal scores resolve to label 0."""
        scores = self.label_scores(chains)
        steps = list(chains.steps())
        backpointers = np.zeros(scores.shape, np.intp)
        for indices in steps:
            candidates = (
                scores[indices - 1, :, None] + self.transitions[chains.ties[indices]]
            )
            backpointers[indices] = candidates.argmax(axis=1)
            scores[indices] += candidates.max(axis=1)
        labels = scores.argmax(axis=1)
        for indices in reversed(steps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def marginals(self, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get P(label 1) per position and expected transition counts."""

        def normalise(values: np.ndarray) -> np.ndarray:
            return values / values.sum(axis=tuple(range(1, values.ndim)), keepdims=True)

        unary = normalise(np.exp(self.label_scores(chains).clip(-40, 40)))
        pairwise = np.exp(self.transitions)
        steps = list(chains.steps())
        forward = unary.copy()
        backward = np.ones(unary.shape)
        expected = np.zeros(pairwise.shape)
        for indices in steps:
            incoming = np.einsum(
                "ci,cij->cj", forward[indices - 1], pairwise[chains.ties[indices]]
            )
            forward[indices] = normalise(incoming * unary[indices])
        for indices in reversed(steps):
            outgoing = (
                pairwise[chains.ties[indices]]
                * (unary[indices] * backward[indices])[:, None, :]
            )
            backward[indices - 1] = normalise(outgoing.sum(axis=2))
            np.add.at(
                expected,
                chains.ties[indices],
                normalise(forward[indices - 1, :, None] * outgoing),
            )
        return normalise(forward * backward)[:, 1], expected


def fit_crf(
    chains: Chains, labels: np.ndarray, epochs: int = 120, l2_penalty: float = 0.5
) -> ChainCrf:
    """Fit a CRF by maximising the L2-regularised log-likelihood with Adam-style gradient ascent."""
    used_slots, feature_ids = np.unique(chains.features.values, return_inverse=True)
    reindexed = Chains(
        Ragged(feature_ids, chains.features.offsets), chains.ties, chains.offsets
    )
    observed = np.zeros((TIE_KINDS, 2, 2))
    for indices in chains.steps():
        np.add.at(
            observed, (chains.ties[indices], labels[indices - 1], labels[indices]), 1
        )

    params = np.zeros(len(used_slots) + observed.size)
    model = ChainCrf(
        params[: len(used_slots)], params[len(used_slots) :].reshape(observed.shape)
    )
    first_moment = np.zeros(len(params))
    second_moment = np.zeros(len(params))
    penalties = np.where(
        np.arange(len(params)) < len(used_slots),
        l2_penalty,
        _TRANSITION_RIDGE * l2_penalty,
    )
    for epoch in range(1, epochs + 1):
        probs, expected = model.marginals(reindexed)
        errors = np.repeat(labels - probs, chains.features.lengths)
        gradient = np.append(
            np.bincount(feature_ids, errors, len(used_slots)), observed - expected
        )
        gradient -= penalties * params
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        params += (
            0.3 * (1.05 - epoch / epochs) * first_moment / (np.sqrt(second_moment) + 1)
        )
    weights = np.zeros(FEATURE_SLOTS, np.float32)
    weights[used_slots] = model.weights
    return ChainCrf(weights, model.transitions.copy())
