"""A linear-chain conditional random field in numpy over many sequences at once.

Sequences of a batch advance together, the longest first, so step ``t`` works on the leading rows
that are longer than ``t``.  Nothing is padded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def in_steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many sequences reach each step, and the flat positions of their items step by step."""
    starts = np.cumsum(lengths) - lengths
    longest_first = np.argsort(-lengths, kind="stable")
    first = starts[longest_first]
    sizes = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
    places = [first[:size] + step for step, size in enumerate(sizes)]
    return sizes, np.concatenate([np.zeros(0, np.int64), *places]).astype(np.int64)


@dataclass
class Chain:
    """Weights of feature and label, and of two labels in a row."""

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Label scores of items whose rows list feature numbers."""
        return self.weights[features].sum(axis=1)

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each item's label probabilities and the expected number of each move (forward-backward)."""
        sizes, places = in_steps(lengths)
        ends = np.cumsum(sizes)
        local = np.exp(scores - scores.max(axis=1, keepdims=True))[places]
        step = np.exp(self.moves)
        ahead, back = np.empty_like(local), np.ones_like(local)
        for t, (size, end) in enumerate(zip(sizes, ends)):
            here = local[end - size:end]
            if t:
                before = end - size - sizes[t - 1]
                here = here * (ahead[before:before + size] @ step)
            ahead[end - size:end] = here / here.sum(axis=1, keepdims=True)
        expected = np.zeros_like(step)
        for t in range(len(sizes) - 1, 0, -1):
            size, end = sizes[t], ends[t]
            before = end - size - sizes[t - 1]
            seen = local[end - size:end] * back[end - size:end]
            out = seen @ step.T
            total = (ahead[before:before + size] * out).sum(axis=1, keepdims=True)
            expected += step * (ahead[before:before + size].T @ (seen / total))
            back[before:before + size] = out / total
        both = ahead * back
        found = np.empty_like(both)
        found[places] = both / both.sum(axis=1, keepdims=True)
        return found, expected

    def best_labels(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The likeliest label sequence of each sequence (Viterbi)."""
        sizes, places = in_steps(lengths)
        ends = np.cumsum(sizes)
        packed = scores[places]
        came, labels = np.zeros(packed.shape, np.int64), np.zeros(len(packed), np.int64)
        for t in range(1, len(sizes)):
            size, end = sizes[t], ends[t]
            before = end - size - sizes[t - 1]
            options = packed[before:before + size, :, None] + self.moves
            came[end - size:end] = options.argmax(axis=1)
            packed[end - size:end] += options.max(axis=1)
        for t in range(len(sizes) - 1, -1, -1):
            size, end = sizes[t], ends[t]
            labels[end - size:end] = packed[end - size:end].argmax(axis=1)
            if t + 1 < len(sizes):
                after = sizes[t + 1]
                labels[end - size:end - size + after] = came[np.arange(end, end + after),
                                                             labels[end:end + after]]
        found = np.empty(len(labels), np.int64)
        found[places] = labels
        return found


def fit_chain(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, n_features: int,
              n_labels: int, *, turns: int = 60, rate: float = 0.3, penalty: float = 1e-3) -> Chain:
    """A chain fitted to labelled sequences by Adam on the penalised log-likelihood."""
    chain = Chain(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))
    if not len(labels):
        return chain
    truth = np.eye(n_labels)[labels]
    inner = np.ones(len(labels), dtype=bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    at = np.flatnonzero(inner)
    moved = np.zeros_like(chain.moves)
    np.add.at(moved, (labels[at - 1], labels[at]), 1)
    parts = [chain.weights, chain.moves]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for turn in range(1, turns + 1):
        found, expected = chain.marginals(chain.scores(features), lengths)
        wrong = np.repeat(found - truth, features.shape[1], axis=0)
        slopes = [np.stack([np.bincount(features.ravel(), wrong[:, y], n_features)
                            for y in range(n_labels)], axis=1), expected - moved]
        for part, slope, mean, square in zip(parts, slopes, means, squares):
            slope = slope / len(lengths) + penalty * part
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            part -= rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return chain
