"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Each token is represented by its class, a tuple of feature names shared by many tokens. Its emission
score for a tag is the sum of the weights of its own features and those of its neighbours. All
sequences in a batch are processed together, so Python loops over positions rather than tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from clickstar.llm.words import offsets_to_segment_ids

# Context window: the relative positions whose features contribute to a token's score.
WINDOW = (-2, -1, 0, 1, 2)
# The only feature of a position outside the sequence.
_BOUNDARY_FEATURE = "edge"
_FORBIDDEN_SCORE = -1e9


@dataclass(frozen=True)
class Sequences:
    """A batch of non-empty sequences.

    Sequence `i` is `tokens[offsets[i]:offsets[i + 1]]`, and each token is an index into `classes`.
    """

    classes: Sequence[Sequence[str]]
    tokens: np.ndarray
    offsets: np.ndarray

    def steps(self, backwards: bool = False) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each position and the indices of the tokens at it, longest sequence first."""
        lengths = np.diff(self.offsets)
        starts = self.offsets[np.argsort(-lengths, kind="stable")]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        for position in range(len(active_counts))[:: -1 if backwards else 1]:
            yield position, starts[: active_counts[position]] + position

    @cached_property
    def neighbours(self) -> list[np.ndarray]:
        """The class of every token's neighbour, for each shift in `WINDOW`."""
        seq_ids = offsets_to_segment_ids(self.offsets)
        indices = np.arange(len(self.tokens))
        before = indices - self.offsets[seq_ids]
        after = self.offsets[seq_ids + 1] - indices
        boundary = len(self.classes)
        return [
            np.where(
                (-before <= shift) & (shift < after),
                np.roll(self.tokens, -shift),
                boundary,
            )
            for shift in WINDOW
        ]

    def indicators(self, features: Mapping[str, int]) -> np.ndarray:
        """Build the class-by-feature indicator matrix, with a final row for the boundary class."""
        matrix = np.zeros((len(self.classes) + 1, len(features)), np.float32)
        for row, names in zip(matrix, [*self.classes, [_BOUNDARY_FEATURE]]):
            row[[features[name] for name in names if name in features]] = 1
        return matrix


@dataclass(frozen=True)
class ChainModel:
    """A linear-chain CRF.

    `weights` is indexed by (shift, feature, tag). `transitions` is indexed by (previous tag, tag),
    with a final row of start scores.
    """

    features: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: Sequences,
        tags: np.ndarray,
        allowed: np.ndarray,
        steps: int = 80,
        l2: float = 0.05,
    ) -> ChainModel:
        """Maximise the conditional likelihood of `tags` over paths of `allowed` transitions."""
        names = sorted(
            {name for names in sequences.classes for name in names}
            | {_BOUNDARY_FEATURE}
        )
        n_tags = allowed.shape[1]
        model = cls(
            {name: index for index, name in enumerate(names)},
            np.zeros((len(WINDOW), len(names), n_tags), np.float32),
            np.where(allowed, 0, _FORBIDDEN_SCORE).astype(np.float32),
        )
        indicators = sequences.indicators(model.features)
        prev_tags = np.roll(tags, 1)
        prev_tags[sequences.offsets[:-1]] = n_tags
        observed = np.zeros(model.transitions.shape)
        np.add.at(observed, (prev_tags, tags), 1)
        bins = [
            (ids[:, None] * n_tags + np.arange(n_tags)).ravel()
            for ids in sequences.neighbours
        ]

        optimisers = _Adam(model.weights), _Adam(model.transitions)
        for _ in range(steps):
            grad, expected = model.expectations(
                model._emissions(sequences, indicators), sequences
            )
            grad[np.arange(len(tags)), tags] -= 1
            class_grad = [
                np.bincount(ids, grad.ravel(), len(indicators) * n_tags) for ids in bins
            ]
            feature_grad = indicators.T @ np.reshape(
                class_grad, (len(WINDOW), -1, n_tags)
            )
            optimisers[0].descend(feature_grad + l2 * model.weights)
            optimisers[1].descend(
                allowed * (expected - observed + l2 * model.transitions)
            )
        return model

    def decode(self, sequences: Sequences) -> np.ndarray:
        """Predict the most likely tags for each sequence."""
        emissions = self._emissions(sequences, sequences.indicators(self.features))
        return self.viterbi(emissions, sequences)

    def viterbi(self, emissions: np.ndarray, sequences: Sequences) -> np.ndarray:
        """Return the highest-scoring tag path for each sequence, given the emission scores."""
        transitions = self.transitions[:-1]
        trellis = np.empty_like(emissions)
        scores = self.transitions[-1][:, None]
        for position, tokens in sequences.steps():
            if position:
                scores = (scores[:, None, : len(tokens)] + transitions[:, :, None]).max(
                    axis=0
                )
            scores = np.add(scores, emissions[tokens].T, order="C")
            trellis[tokens] = scores.T
            # Only relative scores matter, and totals would lose precision on very long sequences.
            scores -= scores.max(axis=0)

        tags = np.zeros(len(emissions), np.int64)
        next_tags = np.zeros(0, np.int64)
        for _, tokens in sequences.steps(backwards=True):
            scores = trellis[tokens].T
            scores[:, : len(next_tags)] += transitions[:, next_tags]
            tags[tokens] = next_tags = scores.argmax(axis=0)
        return tags

    def expectations(
        self, emissions: np.ndarray, sequences: Sequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts by forward-backward."""
        transitions, starts = np.split(np.exp(self.transitions, dtype=np.float64), [-1])
        potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        forward = np.zeros(potentials.shape)
        backward = np.ones(potentials.shape)
        scale = np.ones((len(potentials), 1))
        for position, tokens in sequences.steps():
            mass = potentials[tokens] * (
                forward[tokens - 1] @ transitions if position else starts
            )
            scale[tokens] = mass.sum(axis=1, keepdims=True)
            forward[tokens] = mass / scale[tokens]

        pairwise = np.zeros(transitions.shape)
        for position, tokens in sequences.steps(backwards=True):
            if position:
                message = potentials[tokens] * backward[tokens] / scale[tokens]
                backward[tokens - 1] = message @ transitions.T
                pairwise += forward[tokens - 1].T @ message
        marginals = forward * backward
        return marginals, np.vstack(
            [pairwise * transitions, marginals[sequences.offsets[:-1]].sum(axis=0)]
        )

    def _emissions(self, sequences: Sequences, indicators: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(sequences.tokens), self.weights.shape[2]), np.float32)
        for class_scores, class_ids in zip(
            indicators @ self.weights, sequences.neighbours
        ):
            scores += class_scores.take(class_ids, axis=0)
        return scores


class _Adam:
    """Adam optimiser that updates a parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, values: np.ndarray, learning_rate: float = 0.2):
        self._values, self._rate = values, learning_rate
        self._steps = 0
        self._mean = 0.0
        self._square = 0.0

    def descend(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.8 * self._mean + 0.2 * gradient
        self._square = 0.9 * self._square + 0.1 * gradient**2
        rms = np.sqrt(self._square / (1 - 0.9**self._steps)) + 1e-3
        self._values -= self._rate * self._mean / (1 - 0.8**self._steps) / rms
