"""A linear-chain conditional random field over categorical features, in numpy.

An item (a token, a line) has a row of feature numbers. Its score for each tag
is the sum of these features' weights; neighbouring tags add a transition
weight. Many sequences are worked on at once, one position of all of them at a
time, so the cost in Python follows the longest sequence, not the item count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """Feature weights (features x tags), transitions (from x to) and start scores."""

    weights: np.ndarray
    moves: np.ndarray
    start: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Tag scores of items; `features` has a row of feature numbers for each item."""
        total = np.zeros((len(features), self.weights.shape[1]), np.float32)
        for column in features.T:
            total += self.weights[column]
        return total


def _by_position(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Item numbers sorted by their position in their sequence, and where each position begins.

    Longer sequences come first at every position, so those that go on are a
    prefix of the position before.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    reach = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
    cuts = np.concatenate([[0], np.cumsum(reach)])
    position = np.repeat(np.arange(len(reach)), reach)
    return starts[np.arange(cuts[-1]) - cuts[position]] + position, cuts


def _cut_where_certain(chain: Chain, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and lengths of shorter sequences with the same best tags.

    An item whose score for tag 0 leads by more than any neighbours could make
    up has that tag in every best path. A new sequence can start there, if
    the item before it takes over the move to it.
    """
    into, out = np.vstack([chain.moves, chain.start]), np.hstack([chain.moves, np.zeros((len(chain.start), 1))])
    lead = (into[:, 1:] - into[:, :1]).max(0) + (out[1:] - out[0]).max(1)
    certain = (scores[:, :1] - scores[:, 1:] > lead).all(1)
    starts = np.zeros(len(scores) + 1, bool)
    starts[np.cumsum(lengths) - lengths] = True
    cuts = np.flatnonzero(certain & ~starts[:-1])
    scores = scores.copy()
    scores[cuts - 1] += chain.moves[:, 0]
    scores[cuts, 1:] = -1e30
    starts[cuts] = starts[-1] = True
    return scores, np.diff(np.flatnonzero(starts))


def best_tags(chain: Chain, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Viterbi decoding: the best tag of every item, sequences given by their lengths."""
    if not len(scores):
        return np.empty(0, np.int8)
    scores, lengths = _cut_where_certain(chain, scores, lengths)
    items, cuts = _by_position(lengths)
    local = np.ascontiguousarray(scores[items].T)
    tags = range(len(local))
    back = np.zeros(local.shape, np.int8)
    best: list[np.ndarray] = []
    for t, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if t == 0:
            best = [chain.start[k] + local[k, a:b] for k in tags]
            continue
        now = []
        for k in tags:
            top, source = best[0][: b - a] + chain.moves[0, k], back[k, a:b]
            for j in tags[1:]:
                other = best[j][: b - a] + chain.moves[j, k]
                source[other > top] = j
                np.maximum(top, other, out=top)
            now.append(top + local[k, a:b])
        for k in tags:
            best[k][: b - a] = now[k]
    found = np.empty(len(items), np.int8)
    now = np.argmax(best, 0).astype(np.int8) if len(items) else found
    for t in range(len(cuts) - 2, -1, -1):
        a, b = cuts[t], cuts[t + 1]
        found[a:b] = now[: b - a]
        if t:
            now[: b - a] = back[now[: b - a], np.arange(a, b)]
    out = np.empty_like(found)
    out[items] = found
    return out


def marginals(chain: Chain, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each item's tag probabilities, and the expected number of each move."""
    items, cuts = _by_position(lengths)
    local = scores[items].astype(np.float64)
    local = np.exp(local - local.max(1, keepdims=True))
    moves = np.exp(chain.moves - chain.moves.max()).astype(np.float64)
    ahead, before = np.empty_like(local), None
    for a, b in zip(cuts, cuts[1:], strict=False):
        into = np.exp(chain.start - chain.start.max()) if before is None else before[: b - a] @ moves
        before = into * local[a:b]
        before /= before.sum(1, keepdims=True)
        ahead[a:b] = before
    found, expected = np.empty_like(local), np.zeros_like(moves)
    behind = np.ones((cuts[1] if len(cuts) > 1 else 0, local.shape[1]))
    for t in range(len(cuts) - 2, -1, -1):
        a, b = cuts[t], cuts[t + 1]
        both = ahead[a:b] * behind[: b - a]
        found[a:b] = both / both.sum(1, keepdims=True)
        if t:
            onward = local[a:b] * behind[: b - a]
            last = ahead[cuts[t - 1] : cuts[t - 1] + b - a]
            back = onward @ moves.T
            expected += moves * ((last / (last * back).sum(1, keepdims=True)).T @ onward)
            behind[: b - a] = back / back.sum(1, keepdims=True)
    out = np.empty_like(found)
    out[items] = found
    return out, expected


def fit(
    features: np.ndarray, tags: np.ndarray, lengths: np.ndarray, n_features: int, n_tags: int, rounds: int = 120, rate: float = 0.1, ridge: float = 1e-4
) -> Chain:
    """Maximise the penalised likelihood of tagged sequences with Adam steps over all of them."""
    lengths = lengths[lengths > 0]
    first = np.cumsum(lengths) - lengths
    later = np.ones(len(tags), bool)
    later[first] = False
    at = np.flatnonzero(later)
    seen_moves = np.zeros((n_tags, n_tags))
    np.add.at(seen_moves, (tags[at - 1], tags[at]), 1)
    truth = np.eye(n_tags)[tags]
    sizes = (n_features * n_tags, n_tags * n_tags, n_tags)
    values = np.zeros(sum(sizes))
    mean, square = np.zeros_like(values), np.zeros_like(values)

    def chain() -> Chain:
        a, b, c = np.split(values.astype(np.float32), np.cumsum(sizes)[:2])
        return Chain(a.reshape(n_features, n_tags), b.reshape(n_tags, n_tags), c)

    for step in range(1, rounds + 1 if len(tags) else 1):
        now = chain()
        found, expected = marginals(now, now.scores(features), lengths)
        miss = truth - found
        by_feature = np.zeros((n_features, n_tags))
        for column in features.T:
            for k in range(n_tags):
                by_feature[:, k] += np.bincount(column, miss[:, k], n_features)
        slope = np.concatenate([by_feature.ravel(), (seen_moves - expected).ravel(), miss[first].sum(0)])
        slope = slope / len(tags) - ridge * values
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        values += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return chain()
