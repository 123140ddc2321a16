"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

A rotated unit vector is stored as the signs of its coordinates and one
correction factor, its inner product with the unit vector of these signs. From
them follows an unbiased estimate of the inner product with any other vector,
and a bound on its error. Only pairs that the bound leaves open are computed
in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import acos, ceil, log, log1p, log2, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.common import stored
from ordersight.operators.components import connected_components

LEAST_COSINE = 0.98
#: Two vectors meet if all signs of a table's key agree. Of the pairs just at the least cosine, this share may meet in no table.
MISSED_PAIRS = 1 / 30_000
#: Width of the confidence bound in standard errors.
CONFIDENCE = 5.0
TILE = 2048
SEED = 7


class Keys(NamedTuple):
    """How many signs make up a key, and in how many tables vectors get one."""

    bits: int
    tables: int


def plan_keys(vectors: int, least: float = LEAST_COSINE) -> Keys:
    """Keys that grow with the logarithm of the number of vectors, so that buckets of unlike ones don't grow with it.

    Longer keys part more of the close pairs too, which more tables make up for.
    """
    bits = max(12, round(log2(max(vectors, 1))) + 2)
    meet = (1 - acos(least) / pi) ** bits
    return Keys(bits, ceil(log(MISSED_PAIRS) / log1p(-meet)))


def rotations(size: int, signs: int) -> np.ndarray:
    """Random rotations of vectors of a size, stacked, with at least so many rows."""
    rng = np.random.default_rng(SEED + size)
    return np.concatenate([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-signs // size))])


def unit_vectors(vectors: list[list[float]]) -> np.ndarray:
    """The vectors scaled to length one, in double precision, whatever their scale."""
    x = np.array(vectors, np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def encode(unit: np.ndarray, keys: Keys) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign codes of the first rotation as packed bits, correction factors, and each table's key."""
    size, signs = unit.shape[1], keys.bits * keys.tables
    turned = unit @ rotations(size, max(size, signs)).T
    code = np.packbits(turned[:, :size] > 0, axis=1)
    factor = np.abs(turned[:, :size]).sum(1) / np.sqrt(size)
    bits = (turned[:, :signs] > 0).reshape(len(unit), keys.tables, keys.bits)
    return code, factor, bits @ (1 << np.arange(keys.bits, dtype=np.int64))


def linked_pairs(unit: np.ndarray, code: np.ndarray, factor: np.ndarray, least: float = LEAST_COSINE) -> Iterator[tuple[int, np.ndarray]]:
    """For each vector, the later ones with a cosine of at least `least`.

    A pair is computed in full unless its estimate lies below `least` by more
    than the error bound.
    """
    size = unit.shape[1]
    signs = np.unpackbits(code, axis=1, count=size).astype(np.float32) * 2 - 1
    turned = (unit @ rotations(size, size).T).astype(np.float32)
    error = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0) / max(size - 1, 1)) / factor
    for i in range(len(unit) - 1):
        estimate = signs[i + 1 :] @ turned[i] / (np.sqrt(size) * factor[i + 1 :])
        open_ones = i + 1 + np.flatnonzero(estimate + error[i + 1 :] >= least - 1e-6)
        yield i, open_ones[unit[open_ones] @ unit[i] >= least]


def _codes(keys: Keys) -> Callable[[Iterable], Iterator]:
    """Add code, factor and keys to vectors; all of one size are encoded together."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding").to_pylist()
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                code, factor, found = encode(unit_vectors([vectors[i] for i in at]), keys)
                new = [pa.array([c.tobytes() for c in code], pa.binary()), pa.array(factor), pa.array(list(found), pa.list_(pa.int64()))]
                part = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, "code", "factor", "keys"])

    return run


def _runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of all rows with equal keys, from batches that are sorted by the key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            if held and held[-1].column(key)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _compare(least: float):
    def tile_links(tile: pa.Table) -> tuple[list, list, list]:
        ids, copies = tile.column("class_id").to_numpy(), tile.column("copies").to_numpy()
        side, number = tile.column("side").to_numpy(), int(tile.column("number")[0].as_py())
        unit = unit_vectors(tile.column("embedding").to_pylist())
        code = np.frombuffer(b"".join(tile.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
        keys = np.array(tile.column("keys").to_pylist())[:, :number]
        crossing = side.min() != side.max()
        counts, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, found in linked_pairs(unit, code, tile.column("factor").to_numpy(), least):
            if crossing:
                found = found[side[found] != side[i]]
            new = found[~(keys[found] == keys[i]).any(1)]
            counts[i] += copies[new].sum()
            counts[new] += copies[i]
            joined = np.unique(group[np.append(found, i)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
        linked, moved = np.flatnonzero(counts), np.flatnonzero(group != np.arange(len(ids)))
        a = [*ids[linked], *ids[moved]]
        return a, [*[None] * len(linked), *ids[group[moved]]], [*counts[linked], *[0] * len(moved)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _runs(batches, "tile"):
            if len(tile) > 1:
                columns = [pa.array(c, pa.int64()) for c in tile_links(tile)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "links"])

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is at least
    `least`. Equal vectors are one class, compared once. Classes meet in hash
    tables of signs; a bucket of over 2,048 classes is cut into tiles that are
    compared apart, so a task's memory is bounded and no pair is left out or
    written out. A pair that meets in several tables counts in the first.
    Rows without label, and vectors that are null, empty, zero or hold null or
    non-finite parts, link with nothing. A repeated row is another vector.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = sound & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    classes = rows.where("sound").groupBy("label", "embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    schema = "label {}, embedding array<double>, class_id long, copies long, code binary, factor double, keys array<long>"
    classes = stored(classes.mapInArrow(_codes(plan_keys(vectors.count(), least)), schema.format(rows.schema["label"].dataType.simpleString())), "vector-codes")

    bucket = ["label", "size", "number", "key"]
    entries = classes.select("class_id", "label", F.size("embedding").alias("size"), F.posexplode("keys").alias("number", "key"))
    busy = entries.groupBy(*bucket).count().where("count > 1")
    parts = busy.select(*bucket, F.ceil(F.col("count") / TILE).cast("int").alias("parts"))
    met = entries.join(parts, bucket).withColumn("side", F.pmod(F.xxhash64("class_id"), F.col("parts")).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tile = F.xxhash64(*bucket, F.least("side", "other"), F.greatest("side", "other"))
    met = met.select("class_id", "number", "side", tile.alias("tile"))
    tiles = met.join(classes.drop("label"), "class_id").repartition("tile").sortWithinPartitions("tile", "class_id")
    found = stored(tiles.mapInArrow(_compare(least), "a long, b long, links long"), "vector-links")

    groups = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "class_id")
    links = found.groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("links"))
    known = classes.select("label", "embedding", "class_id", "copies").join(links, "class_id", "left").join(groups, "class_id", "left")
    known = known.select(
        "label",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class_id").alias("component_id"),
    )
    linked = rows.where("sound").join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
