"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.common import stored, text_slices
from ordersight.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text.

    Words are runs without ASCII white space, with A-Z lower-cased. A bit is
    set when over half of the shingles' hashes have it, repeats included. A
    shorter text is one shingle; a text without words gives zero.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    shingles = map(b" ".join, runs if len(words) >= shingle_words else [words])
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 100_000):
        part = hashes[start : start + 100_000].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprint_batches(shingle_words: int) -> Callable[[Iterable], Iterator]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())
            columns = [part.column("doc_id"), part.column("text_key"), found]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "fingerprint"])

    return run


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fingerprint) of every document, computed where its text is read; `text_key` is a hash of the text."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key(), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_fingerprint_batches(shingle_words), "doc_id long, text_key long, fingerprint long")


def _text_key() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_key")


def _segments(max_distance: int) -> list[int]:
    """Bit masks of the segments: so many that one differs in a single bit at most."""
    n = max_distance // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _ball(key: Column) -> Column:
    """A segment's bits, and these with each set bit cleared in turn."""
    cleared = F.transform(
        F.sequence(F.lit(0), F.lit(63)), lambda b: key.bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), b)))
    )
    return F.array_distinct(F.concat(F.array(key), cleared))


def close_pairs(values: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most `max_distance` bits.

    Two such values agree but for one bit in at least one segment, and the
    value that has this bit reaches the other by clearing it. So each value
    looks up its segments with no or one bit cleared in a table of exact
    segments, and the full distance is checked on what is found. A value has a
    bounded number of neighbours, since copies share one value.
    """
    tables = F.explode(
        F.array(*(F.struct(F.lit(i).alias("segment"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(_segments(max_distance))))
    )
    exact = values.select(F.col("fingerprint").alias("a"), tables.alias("t")).select("a", "t.*")
    looked_up = exact.select(F.col("a").alias("b"), "segment", F.explode(_ball(F.col("key"))).alias("key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return (
        looked_up.join(exact, ["segment", "key"])
        .where((F.col("a") != F.col("b")) & near)
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Every row's doc_id, text_key and fingerprint, its group as a fingerprint, and the group's smallest doc_id."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    values = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(close_pairs(values.select("fingerprint"), max_distance))
    linked = linked.withColumnRenamed("node", "fingerprint")
    groups = linked.join(values, "fingerprint")
    least = groups.groupBy("component").agg(F.min("first_id").alias("group_id"))
    values = values.join(linked, "fingerprint", "left").join(least, "component", "left")
    group = F.coalesce("component", "fingerprint").alias("group")
    values = values.select("fingerprint", group, F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(values, "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of `docs`.

    `component_id` is the smallest doc_id that links reach. Documents with one
    fingerprint are collapsed first, so a group of any number of copies is one
    value in the search. Rows without doc_id are fingerprinted too and take
    the smallest id of their group, or null if it has none. Null texts count
    as empty; repeated rows come back as often as they came; an empty table
    gives an empty result. Other columns are not read.
    """
    return _grouped(docs, shingle_words, max_distance).select("doc_id", "fingerprint", "component_id")


def _id_or_none(doc_id: str) -> Column:
    """The id, or the least whole number for none: never null, so that the join and the removal of copies share one shuffle."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63)))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, all columns unchanged.

    Rows without doc_id come last in their group. Rows that share an id but
    are in different groups all count; of repeated rows one stays. Null texts
    count as empty; an empty table gives none.
    """
    row = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_key")
    first = _grouped(docs, shingle_words, max_distance).groupBy("group").agg(F.min(row).alias("row"))
    first = first.select(_id_or_none("row.doc_id").alias("first_id"), F.col("row.text_key").alias("first_key"))
    keyed = docs.select("*", _id_or_none("doc_id").alias("kept_id"), _text_key().alias("kept_key"))
    same = (F.col("kept_id") == F.col("first_id")) & (F.col("kept_key") == F.col("first_key"))
    return keyed.join(first, same, "left_semi").dropDuplicates(["kept_id", "kept_key"]).select(*(keyed[c] for c in docs.columns))
