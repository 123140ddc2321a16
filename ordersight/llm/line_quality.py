"""Document quality from a conditional random field that tags every line good or bad."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm import crf
from ordersight.llm.common import labelled_sample, text_slices

TRAINING_DOCS = 4000
BINS = 8
#: Upper edges of the bins of each line measure; all but the first two are shares of the line's bytes or words.
EDGES = np.array(
    [
        [1, 3, 6, 12, 25, 60, 150],  # words
        [2, 3, 4, 5, 6, 8, 12],  # bytes in a word
        [0.001, 0.01, 0.03, 0.06, 0.1, 0.2, 0.4],  # upper-case letters
        [0.001, 0.01, 0.03, 0.06, 0.1, 0.2, 0.4],  # digits
        [0.001, 0.01, 0.02, 0.04, 0.08, 0.15, 0.3],  # symbols rare in prose
        [0.001, 0.01, 0.03, 0.06, 0.1, 0.2, 0.4],  # other punctuation
        [0.1, 0.25, 0.4, 0.55, 0.7, 0.85, 0.95],  # distinct words
        [0.001, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7],  # words equal to the word before
    ]
)
MEASURES = len(EDGES)
N_FEATURES = 3 * MEASURES * (BINS + 1)

_KINDS = np.zeros(256, np.uint8)
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[list(b"#*$%&|<>!^~{}[]\\=_+@")] = 3
_KINDS[list(b".,;:?'\"()-/")] = 4


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, bytes of each line, and the number of lines of each text.

    A line's features are the bins of its measures and those of the lines
    before and after it; a missing neighbour has a bin of its own. An empty
    text is one empty line.
    """
    raw = [t.encode("utf-8", "replace") for t in texts]
    lines = [t.split(b"\n") for t in raw]
    counts = np.array([len(x) for x in lines], np.int64)
    flat = [line for x in lines for line in x]
    size = np.array([len(x) for x in flat], np.int64)
    words = [x.split() for x in flat]
    n_words = np.array([len(w) for w in words], np.int64)
    distinct = np.array([len(set(w)) for w in words], np.int64)
    doubled = np.array([sum(map(eq, w, w[1:])) for w in words], np.int64)
    kinds = _KINDS[np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)] if flat else np.zeros(0, np.uint8)
    first = np.cumsum(size + 1) - size - 1
    share = [np.add.reduceat(kinds == k, first, dtype=np.int64) / np.maximum(size, 1) for k in (1, 2, 3, 4)] if flat else [size] * 4
    measures = [n_words, size / np.maximum(n_words, 1), *share, distinct / np.maximum(n_words, 1), doubled / np.maximum(n_words, 1)]
    own = np.stack([np.searchsorted(e, m, "left") for e, m in zip(EDGES, measures, strict=True)], 1)
    ends = np.cumsum(counts)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[ends - counts] = BINS
    after[ends - 1] = BINS
    features = np.concatenate([own, before, after], 1) + np.arange(3 * MEASURES) * (BINS + 1)
    return features, size, counts


@dataclass
class LineModel:
    """The chain over lines, and a logistic curve from the share of good text to the score."""

    chain: crf.Chain
    slope: float
    offset: float

    def good_share(self, texts: list[str]) -> np.ndarray:
        """Length-weighted mean of the lines' probabilities of being good, by text."""
        if not texts:
            return np.zeros(0)
        features, size, counts = line_features(texts)
        good = crf.marginals(self.chain, self.chain.scores(features), counts)[0][:, 1]
        first = np.cumsum(counts) - counts
        weight = size + 1.0
        return np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that a text is good, between 0 and 1."""
        return 1 / (1 + np.exp(-(self.slope * self.good_share(texts) + self.offset)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a light penalty."""
    design, at = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ at))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 0.05 * np.eye(2)
        at = at + np.linalg.solve(curve, design.T @ (y - p) - 0.05 * at)
    return float(at[0]), float(at[1])


def fit_line_model(texts: list[str], good: np.ndarray) -> LineModel:
    """Learn from texts labelled as a whole: every line takes its text's label.

    Lines found in both kinds of text end up near their share of good ones,
    and the chain lets their neighbours decide. Without labels of both kinds
    every text scores the share of good labels, or 0.5 without any.
    """
    if len(set(good.tolist())) < 2:
        share = float(np.mean(good)) if len(good) else 0.5
        blank = crf.Chain(np.zeros((N_FEATURES, 2), np.float32), np.zeros((2, 2), np.float32), np.zeros(2, np.float32))
        return LineModel(blank, 0.0, float(np.log((share + 0.01) / (1.01 - share))))
    features, _, counts = line_features(texts)
    chain = crf.fit(features, np.repeat(good, counts), counts, N_FEATURES, 2)
    model = LineModel(chain, 1.0, 0.0)
    model.slope, model.offset = _logistic(model.good_share(texts), good)
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCS) -> LineModel:
    """Fit the model on at most `rows` labelled documents (label 1: good)."""
    sample = labelled_sample(docs, labels, "quality", rows)
    texts = [t or "" for t in sample.column("text").to_pylist()]
    return fit_line_model(texts, sample.column("label").to_numpy().astype(np.int64))


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """(doc_id, score) of every row; null texts count as empty, repeated rows are scored alike."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(texts))], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: LineModel, least: float = 0.5) -> DataFrame:
    """Keep the rows whose text scores at least `least`, all columns unchanged."""
    names = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield part.filter(pa.array(model.score(texts) >= least)).select(names)

    return docs.mapInArrow(run, docs.schema)
