"""Quality rules over document statistics, and boosted trees that judge what the rules let pass."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.common import labelled_sample, text_slices

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW = 3
TRAINING_DOCS = 5000
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, and the direction in which each may move the chance of being good (0: either).
FEATURES = {
    "words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "duplicate_line_share": -1,
    "repeat_share": -1,
    "doubled_share": -1,
    "distinct_share": 0,
    "capital_share": 0,
    "exclamation_share": 0,
    "digit_share": 0,
}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of `window` words found twice or more in the text."""
    runs = list(zip(*(islice(words, i, None) for i in range(window)), strict=False))
    often = {run for run, n in Counter(runs).items() if n > 1}
    total = reach = 0
    for i, run in enumerate(runs) if often else ():
        if run in often:
            total += i + window - max(i, reach)
            reach = i + window
    return total


def measure(text: str) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The counts that the rules use and the features that the trees use, of a whole text."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    repeats = len(lines) - len(set(lines))
    again = repeated_words(words)
    size = max(chars, 1)
    features = (
        n,
        chars / max(n, 1),
        symbols / size,
        repeats / max(len(lines), 1),
        again / max(n, 1),
        sum(map(eq, words, islice(words, 1, None))) / max(n, 1),
        len(set(words)) / max(n, 1),
        (len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) / size,
        text.count("!") / size,
        (len(raw) - len(raw.translate(None, b"0123456789"))) / size,
    )
    return (n, chars, symbols, repeats, again), features


@dataclass
class Trees:
    """Boosted trees as flat node arrays: leaves point to themselves, so all rows step alike."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        at = np.repeat(self.roots[None, :], len(rows), 0)
        line = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[line, self.feature[at]] <= self.cut[at], self.low[at], self.high[at])
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(1))))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, directions: Iterable[int], n_trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, least: float = 2.0
) -> Trees:
    """Boost trees on the logistic loss, with monotonic directions for chosen features.

    A cut on a feature with a direction is taken only if its two sides differ
    that way, and the middle between them then bounds all leaves below, so the
    whole sum is monotonic. Without rows every score is 0.5.
    """
    signs = np.array(list(directions))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) if len(c) else np.zeros(1) for c in rows.T]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, rows.T, strict=True)], 1)
    nodes: list[list[float]] = []  # feature, cut, low, high, value
    total = np.full(len(rows), base)
    slope = curve = np.zeros(0)

    def grow(held: np.ndarray, left: int, floor: float, roof: float) -> int:
        me = len(nodes)
        g, h = slope[held].sum(), curve[held].sum()
        value = float(np.clip(g / (h + 1), floor, roof))
        nodes.append([0, np.inf, me, me, value * rate])
        if not left:
            return me
        best = (1e-6, 0, 0, 0.0, 0.0)
        for f, sign in enumerate(signs):
            size = len(edges[f]) + 1
            gl = np.cumsum(np.bincount(binned[held, f], slope[held], size))[:-1]
            hl = np.cumsum(np.bincount(binned[held, f], curve[held], size))[:-1]
            low, high = np.clip(gl / (hl + 1), floor, roof), np.clip((g - gl) / (h - hl + 1), floor, roof)
            gain = gl * low - (hl + 1) * low**2 / 2 + (g - gl) * high - (h - hl + 1) * high**2 / 2 - (g * value - (h + 1) * value**2 / 2)
            gain[(hl < least) | (h - hl < least) | (sign * (high - low) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (float(gain[k]), f, k, float(low[k]), float(high[k]))
        gain, f, k, low, high = best
        if gain > 1e-6:
            under = binned[held, f] <= k
            middle = (low + high) / 2
            bounds = {0: ((floor, roof), (floor, roof)), 1: ((floor, middle), (middle, roof)), -1: ((middle, roof), (floor, middle))}[int(signs[f])]
            nodes[me][:2] = [f, edges[f][k]]
            nodes[me][2] = grow(held[under], left - 1, *bounds[0])
            nodes[me][3] = grow(held[~under], left - 1, *bounds[1])
        return me

    roots = []
    for _ in range(n_trees if len(rows) else 0):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        roots.append(grow(np.arange(len(rows)), depth, -8.0, 8.0))
        start = roots[-1]
        at = np.full(len(rows), start)
        table = np.array(nodes)
        for _ in range(depth):
            at = np.where(rows[np.arange(len(rows)), table[at, 0].astype(int)] <= table[at, 1], table[at, 2], table[at, 3]).astype(int)
        total = total + table[at, 4]
    table = np.array(nodes).reshape(-1, 5)
    feature, low, high = (table[:, i].astype(np.int64) for i in (0, 2, 3))
    return Trees(np.array(roots, np.int64), feature, table[:, 1], low, high, table[:, 4], depth, base)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCS) -> Trees:
    """Fit the trees on at most `rows` documents labelled by quality."""
    sample = labelled_sample(docs, labels, "quality", rows)
    features = np.array([measure(t or "")[1] for t in sample.column("text").to_pylist()]).reshape(-1, len(FEATURES))
    return fit_trees(features, sample.column("label").to_numpy().astype(np.float64), FEATURES.values())


def judge(docs: DataFrame, trees: Trees) -> DataFrame:
    """(doc_id, the five counts, base_failed, score, kept) of every row.

    A document fails the base rules with under 50 words or with over half of
    its words in repeated runs; the trees decide on the others. Null texts
    count as empty, and repeated rows are judged alike.
    """
    names = ["doc_id", *COUNTS, "base_failed", "score", "kept"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = [measure(t) for t in texts]
            counts = np.array([c for c, _ in found], np.int64)
            score = trees.score(np.array([f for _, f in found]))
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
            columns = [*counts.T, failed, score, ~failed & (score >= 0.5)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "base_failed boolean", "score double", "kept boolean"])
    return rows.mapInArrow(run, schema)
