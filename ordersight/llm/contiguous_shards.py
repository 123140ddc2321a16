"""Deal documents to shards of nearly equal size, keeping equal texts together.

Groups of equal texts are put in order of a 63-bit hash of their text. The order
is cut into runs, one for each shard, so that the largest shard is as small as
that order allows. Which capacity is the smallest is found by binary search: a
capacity is feasible if filling shards greedily needs no more of them than there
are. The search knows sizes only for blocks of the hash range, and looks closer
where a cut could lie, so what it holds doesn't grow with the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.common import stored

SHARDS = 24
#: Bytes that a document takes beside its text.
ROW_BYTES = 8
KEY_BITS = 63
#: Two to this power bounds the blocks whose sizes are looked up at once.
BLOCK_BITS = 14
#: Rows numbered together, on average.
BUCKET_ROWS = 10_000


class Block(NamedTuple):
    """The groups whose keys, without their lowest `shift` bits, are equal to those of `start`."""

    start: int
    shift: int
    size: int
    groups: int


class Layout(NamedTuple):
    """Keys that have a shard of their own, and the first key of every later shard among the others."""

    alone: list[int]
    cuts: list[int]


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _blocks(groups: DataFrame, shift: int) -> list[Block]:
    prefix = F.shiftright("key", shift).alias("prefix")
    held = groups.groupBy(prefix).agg(F.sum("size").alias("size"), F.count("*").alias("groups"))
    return sorted(Block(r["prefix"] << shift, shift, r["size"], r["groups"]) for r in held.collect())


def _least(low: int, high: int, feasible: Callable[[int], bool]) -> int:
    """The smallest number for which `feasible` holds, given that it holds for `high` and from there on."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)
    return low


def _fill(blocks: list[Block], ends: list[int], capacity: int, shards: int, inside: bool) -> list[int]:
    """Where greedily filled shards end, as sums of sizes.

    With `inside`, a shard may end anywhere in a block of several groups,
    which is at least as good as any real cut; otherwise only between blocks.
    """
    at, found = 0, []
    for _ in range(shards):
        k = bisect_right(ends, at + capacity) - 1
        partly = inside and k < len(blocks) and blocks[k].groups > 1
        at = at + capacity if partly else max(at, ends[k])
        found.append(at)
    return found


def _even_cuts(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Block numbers at which to cut: no shard exceeds the capacity, and each is near the mean of what is left."""
    latest = [len(ends) - 1]
    for _ in range(shards - 1):
        latest.append(bisect_left(ends, ends[latest[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        mean = ends[at] + (ends[-1] - ends[at]) / left
        near = bisect_left(ends, mean)
        if near > at + 1 and mean - ends[near - 1] < ends[near] - mean:
            near -= 1
        at = min(max(near, latest[left - 1], at + 1), bisect_right(ends, ends[at] + capacity) - 1)
        cuts.append(at)
    return cuts


def plan_layout(groups: DataFrame, shards: int = SHARDS, block_bits: int = BLOCK_BITS) -> Layout:
    """Where to cut groups (key, size) in order of their keys, so that the largest shard is smallest.

    A group larger than an equal part of what is left gets a shard of its own
    first; otherwise the shards beside it would be filled to its size and
    others stay empty. Keys are unique, from 0 to 2^63 - 1; sizes are positive.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    alone: list[int] = []
    for group in groups.orderBy(F.desc("size"), "key").limit(shards - 1).collect():
        if group["size"] * (shards - len(alone)) <= total:
            break
        alone.append(group["key"])
        total -= group["size"]
    shards -= len(alone)
    if not total or shards == 1:
        return Layout(alone, [])

    groups = groups.where(~F.col("key").isin(alone))
    shift = KEY_BITS - block_bits
    blocks = _blocks(groups, shift)
    while True:
        ends = [0, *accumulate(b.size for b in blocks)]
        reached = lambda capacity, inside: _fill(blocks, ends, capacity, shards, inside)[-1] >= total
        low = _least(-(-total // shards), total, lambda c: reached(c, True))
        high = _least(low, total, lambda c: reached(c, False))
        if low == high:
            return Layout(alone, [blocks[k].start for k in _even_cuts(ends, high, shards) if k < len(blocks)])
        places = zip(_fill(blocks, ends, low, shards, False), _fill(blocks, ends, high, shards, True), strict=True)
        held = {k for a, b in places for k in range(bisect_right(ends, a) - 1, bisect_right(ends, b)) if k < len(blocks)}
        widest = max(blocks[k].shift for k in held if blocks[k].groups > 1)
        chosen = {k for k in held if blocks[k].shift == widest}
        shift = max(0, widest - max(1, block_bits - len(chosen).bit_length()))
        firsts = sorted(k for k in chosen if k - 1 not in chosen)
        lasts = sorted(k for k in chosen if k + 1 not in chosen)
        spans = [(blocks[a].start, blocks[b].start + (1 << widest) - 1) for a, b in zip(firsts, lasts, strict=True)]
        finer = _blocks(groups.where(_any([F.col("key").between(*span) for span in spans])), shift)
        blocks = sorted([b for k, b in enumerate(blocks) if k not in chosen] + finer)


def _shard(layout: Layout) -> Column:
    """The shard of a key."""
    place = reduce(lambda a, b: a + b, [(F.col("key") >= cut).cast("int") for cut in layout.cuts], F.lit(0))
    for number, key in enumerate(layout.alone, start=len(layout.cuts) + 1):
        place = F.when(F.col("key") == key, number).otherwise(place)
    return place.cast("int")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of every document and its slot there, counted from 0 without gaps.

    Returns (doc_id, size, text_crc32, shard, slot). A document's size is the
    bytes of its text in UTF-8 and 8 more. Equal texts share a shard, a null
    text counting as an empty one. Rows keep their shard and slot however the
    input is partitioned, unless they have no doc_id. Repeated rows get a slot
    each, other columns are ignored, and an empty table gives no rows.
    With fewer different texts than shards, some shards stay empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS).alias("key"),
        F.monotonically_increasing_id().alias("read_at"),
    )
    rows = stored(rows, "sized-documents")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")), "text-groups")
    buckets = 1 + rows.count() // BUCKET_ROWS
    bucket = F.pmod(F.xxhash64(F.coalesce("doc_id", "read_at"), "key"), F.lit(buckets))
    placed = rows.select("*", _shard(plan_layout(groups, shards)).alias("shard"), bucket.alias("bucket"))

    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("held"))
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "key", "read_at")
    numbered = placed.withColumn("number", F.row_number().over(within))
    slot = (F.col("offset") + F.col("number") - 1).cast("long").alias("slot")
    return numbered.join(offsets, ["shard", "bucket"]).select("doc_id", "size", "text_crc32", "shard", slot)
