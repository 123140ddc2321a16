"""Find stretches of words that repeat themselves at once, and collapse each to one period.

A run is a stretch with a smallest period that fits into it at least twice and
that no neighbouring word continues. Every run contains, under the order of
words or under its reverse, a Lyndon word that is one period long and the
longest at its place. The first phase of Baier's suffix sorting gives these
longest Lyndon words for all places; comparing what lies before and behind each
extends it to its run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.common import text_slices

LEAST_WORDS = 12
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(words: Sequence[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    Places lie in groups, ordered by the Lyndon word known for them so far, at
    first one word. Groups are visited from the highest down. The nearest place
    on the left that is in a lower group takes all visited words between into
    its own Lyndon word, and moves to a new group right above its old one; of
    places from one group, those that take more words go higher.
    """
    ranks = {word: rank for rank, word in enumerate(sorted(set(words)))}
    # Place 0 and group -1 stand for none, so places count from 1.
    group = [-1, *(ranks[w] for w in words)]
    members: list[list[int]] = [[] for _ in ranks]
    for place in range(1, len(group)):
        members[group[place]].append(place)
    length = [1] * len(group)
    below, above = list(range(-1, len(ranks) - 1)), list(range(1, len(ranks) + 1))
    nearest = list(range(len(group)))  # leads to the nearest place on the left that is not visited yet

    current = len(ranks) - 1
    while current >= 0:
        here = [place for place in members[current] if group[place] == current]
        for place in here:
            nearest[place] = place - 1
        taken: dict[int, int] = {}
        for place in here:
            while nearest[place] != place:
                nearest[place] = nearest[nearest[place]]
                place = nearest[place]
            if place:
                taken[place] = taken.get(place, 0) + 1
        moving: dict[tuple[int, int], list[int]] = {}
        for place, times in taken.items():
            moving.setdefault((times, group[place]), []).append(place)
        for (times, old), places in sorted(moving.items(), reverse=True):
            new, higher = len(members), above[old]
            members.append(places)
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
            for place in places:
                group[place] = new
                length[place] += times * length[here[0]]
        current = below[current]
    return length[1:]


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many first items of two arrays are equal."""
    at, step, end = 0, 32, min(len(left), len(right))
    while at < end:
        differ = left[at : min(at + step, end)] != right[at : min(at + step, end)]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = at + step, step * 4
    return end


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least `least` words, in order. Words are given as numbers."""
    size, found, places = len(words), set(), np.arange(len(words))
    for order in (words, -words):
        periods = np.array(lyndon_lengths(order.tolist()), np.int64)
        ends = places + periods
        goes_on = words[np.minimum(ends, size - 1)] == words
        goes_on &= ends < size
        goes_on[1:] |= words[:-1] == words[ends[1:] - 1]
        seen: dict[int, int] = {}  # where the last stretch of each period ended
        for start in np.flatnonzero(goes_on).tolist():
            period = int(periods[start])
            if start + period <= seen.get(period, 0):
                continue
            after = _agreeing(words[start:], words[start + period :])
            before = _agreeing(words[:start][::-1], words[: start + period][::-1])
            seen[period] = start + period + after
            length = before + period + after
            if length >= max(least, 2 * period):
                found.add((start - before, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeating_stretches(words: list[bytes], window: int) -> list[tuple[int, int]]:
    """Stretches whose words all lie in a window of words that the text holds twice.

    A run of at least two windows lies wholly in one of them: its words less
    one period reappear one period later, and are at least a window long.
    """
    if len(words) <= window:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = len(words) - window + 1
    mixed = np.zeros(count, np.uint64)
    for k in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return []
    change = np.zeros(len(words) + 1, np.int64)
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    change[twice] += 1
    change[twice + window] -= 1
    inside = np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8)
    edges = np.flatnonzero(np.diff(inside))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def text_runs(words: list[bytes], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least `least` words in a text, by start and then period."""
    found = []
    for start, end in _repeating_stretches(words, max(1, least // 2)):
        numbers: dict[bytes, int] = {}
        part = np.array([numbers.setdefault(w, len(numbers)) for w in words[start:end]], np.int64)
        found += [(start + at, length, period) for at, length, period in find_runs(part, least)]
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[k] for k in np.flatnonzero(keep)]


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_slices(batches):
        runs, collapsed = [], []
        for text in texts:
            words = text.encode().split()
            found = text_runs(words)
            runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
            collapsed.append(b" ".join(collapse(words, found)).decode())
        columns = [part.column("doc_id"), pa.array(runs, pa.list_(RUN_TYPE)), pa.array(collapsed, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs of at least 12 words, and its text with each run cut to its first period.

    Returns (doc_id, runs, collapsed). Words are parted by ASCII white space
    and counted from 0; collapsed texts join them by one space. Runs are
    ordered by start and then period, and may overlap. A null text counts as
    an empty one, which has no runs; repeated rows are each returned, other
    columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scan, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
