"""A manifest of a corpus as one tree of digests, and proofs that rows belong to it.

Rows are leaves. Those of one source form a tree, in order of doc_id, and the
sources' roots form a tree above them. A node is the digest of up to 16 nodes
below it. The manifest stores each node's digest with its children's digests.
A proof is read by descending from the root along the digits of a row's rank,
collecting the children that lie beside the way; with it, the root can be
recomputed from a row alone, and shows whether the row has changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.common import in_ranges, stored
from ordersight.operators.checks import union_all
from ordersight.operators.distribution import earlier
from ordersight.operators.star import sequence_ids

CHILDREN = 16
SEGMENTS = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(**changed: Column) -> Column:
    """Digest of a document: its five columns, each as its length in bytes, a colon and its value, or `-` if null.

    A column can be replaced, such as by `text=...`, to get the digest of a changed row.
    """
    parts = []
    for name in ("doc_id", "source", "lang", "n_chars", "text"):
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return digest(F.concat(*parts))


@dataclass
class Trees:
    """Trees of digests side by side.

    `levels[k]` holds the nodes that are k + 1 steps above the leaves, as
    (tree, at, digest, children); `roots` has (tree, height, digest).
    """

    levels: list[DataFrame]
    roots: DataFrame


@dataclass
class Manifest:
    """A row for each leaf (with doc_id, leaf, tree and at), the sources' trees, and the tree above them.

    `root` is None for an empty corpus.
    """

    leaves: DataFrame
    sources: Trees
    top: Trees
    root: str | None


def _grow(leaves: DataFrame, largest: int, name: str) -> Trees:
    """Build and store the trees over leaves (tree, at, digest), which count from 0 in each tree; `largest` is the most."""
    levels, roots, below = [], [], leaves
    for height in range(_height(largest) + 1):
        parent = F.shiftright("at", CHILDREN.bit_length() - 1).alias("at")
        held = below.groupBy("tree", parent).agg(F.array_sort(F.collect_list(F.struct("at", "digest"))).alias("held"))
        # A first parent with one child stands above all that was left of its tree: the root.
        single = (F.col("at") == 0) & (F.size("children") == 1)
        level = held.select("tree", "at", F.col("held.digest").alias("children")).withColumn("is_root", single)
        level = level.withColumn("digest", F.when(single, F.col("children")[0]).otherwise(digest(F.array_join("children", ""))))
        level = stored(level, f"{name}-{height}")
        roots.append(level.where("is_root").select("tree", F.lit(height).alias("height"), "digest"))
        levels.append(level.where("not is_root").drop("is_root"))
        below = levels[-1].select("tree", "at", "digest")
    return Trees(levels[:-1], stored(union_all(roots), f"{name}-roots"))


def _height(leaves: int) -> int:
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // CHILDREN), height + 1
    return height


def build_manifest(docs: DataFrame, keep: Sequence[str] = ()) -> Manifest:
    """The manifest of all rows; columns named in `keep` stay beside their leaves.

    A source's rows are leaves in order of doc_id, null first, and equal ids in
    order of their digests. A null source is a source, the first one. Repeated
    rows are leaves each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", row_digest().alias("leaf"), *keep)
    placed = in_ranges(stored(rows, "leaf-digests"), ["source", "doc_id", "leaf"])
    placed = placed.withColumn("number", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
    parts = placed.groupBy("_part").agg(F.count("*").alias("held"))
    offsets = stored(parts.select("_part", earlier("held", "_part").alias("offset")), "leaf-offsets")
    placed = placed.join(F.broadcast(offsets), "_part").withColumn("number", F.col("number") + F.col("offset"))

    sources = placed.groupBy("source").agg(F.min("number").alias("first"), F.count("*").alias("held"))
    sources = stored(sequence_ids(stored(sources, "sources"), "first", "tree"), "sources")
    count, largest = sources.agg(F.count("*"), F.coalesce(F.max("held"), F.lit(0))).first()
    mine = sources.select(F.col("source").alias("of"), (F.col("tree") - 1).alias("tree"), "first")
    leaves = placed.join(mine, F.col("source").eqNullSafe(F.col("of"))).withColumn("at", F.col("number") - F.col("first"))
    leaves = stored(leaves.select("doc_id", "leaf", *keep, "tree", "at"), "leaves")

    trees = _grow(leaves.select("tree", "at", F.col("leaf").alias("digest")), largest, "source-nodes")
    top = _grow(trees.roots.select(F.lit(0).alias("tree"), F.col("tree").alias("at"), "digest"), count, "top-nodes")
    found = top.roots.first()
    return Manifest(leaves, trees, top, found["digest"] if found else None)


def _descend(requests: DataFrame, level: DataFrame, digit: Column, steps: Column | None = None) -> DataFrame:
    """Go one step down from `digest` to the child that a digit names, and add its siblings to `path`.

    With `steps`, only requests for which it holds go down.
    """
    records = level.select(F.col("digest").alias("of"), "children").dropDuplicates(["of"])
    same = F.col("digest") == F.col("of")
    found = requests.join(records, same if steps is None else same & steps, "left")
    moves = F.col("children").isNotNull()
    path = F.when(moves, F.concat("path", F.array(_segment("children", digit)))).otherwise(F.col("path"))
    child = F.when(moves, F.get("children", digit)).otherwise(F.col("digest"))
    return found.withColumns({"path": path, "digest": child}).drop("of", "children")


def _segment(children: str, digit: Column) -> Column:
    """The children left and right of one of them, each side as one text."""
    left = F.array_join(F.slice(children, F.lit(1), digit), "")
    right = F.array_join(F.slice(children, digit + 2, F.lit(CHILDREN)), "")
    return F.struct(left.alias("left"), right.alias("right"))


def _digit(rank: str, level: int) -> Column:
    bits = CHILDREN.bit_length() - 1
    return F.shiftright(rank, bits * level).bitwiseAND(CHILDREN - 1).cast("int")


def add_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add to some or all rows of the manifest's leaves their source's root and `siblings`, the proof.

    Siblings are given from the leaf upwards, one (left, right) pair of texts
    for each step. Leaves with the same parent go down together.
    """
    # Depends on a column, so that it isn't taken for a constant and the join on it stays one on equal digests.
    root = F.when(F.col("tree").isNotNull(), F.lit(manifest.root))
    paths = requests.select("tree").distinct().withColumns({"digest": root, "path": F.array().cast(SEGMENTS)})
    for k in reversed(range(len(manifest.top.levels))):
        paths = _descend(paths, manifest.top.levels[k], _digit("tree", k))
    heights = manifest.sources.roots.select("tree", "height")
    paths = stored(paths.join(heights, "tree").withColumn("subroot", F.col("digest")), "source-paths")

    parent = F.shiftright("at", CHILDREN.bit_length() - 1)
    families = requests.select("tree", parent.alias("parent")).distinct().join(paths, "tree")
    for k in reversed(range(1, len(manifest.sources.levels))):
        families = _descend(families, manifest.sources.levels[k], _digit("parent", k - 1), F.col("height") > k)
    if manifest.sources.levels:
        records = manifest.sources.levels[0].select(F.col("digest").alias("of"), "children").dropDuplicates(["of"])
        families = families.join(records, (F.col("digest") == F.col("of")) & (F.col("height") > 0), "left")
    else:
        families = families.withColumn("children", F.lit(None).cast("array<string>"))

    families = families.select("tree", "parent", "subroot", "children", F.reverse("path").alias("path"))
    found = requests.withColumn("parent", parent).join(families, ["tree", "parent"])
    lowest = F.when(F.col("children").isNotNull(), F.array(_segment("children", _digit("at", 0)))).otherwise(F.array().cast(SEGMENTS))
    return found.withColumn("siblings", F.concat(lowest, "path")).drop("parent", "children", "path")


def fold(leaf: Column | str, siblings: Column | str = "siblings") -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, start, lambda node, beside: digest(F.concat(beside.left, node, beside.right)))
