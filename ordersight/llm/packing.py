"""Pack documents into sequences of bounded length by best-two-fit."""

from __future__ import annotations

import base64
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordersight.llm.common import stored, text_slices

SEQUENCE_TOKENS = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k"
#: Texts that are one token each, though no word of the vocabulary.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: How this vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP_PIECES = 100_000
LEAST_GROUPS = 1


def encoder(folder: str) -> Callable[[str], np.ndarray]:
    """The token ids of a text, by the byte-level tokenizer whose files lie in a folder.

    White space of a million characters or so is too long for the fast
    encoder; a text that holds it is encoded by the slower one, which gives
    the same ids.
    """
    with (Path(folder) / f"{VOCABULARY}.tiktoken").open("rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:
            slow = Tokenizer.from_file(str(Path(folder) / f"{VOCABULARY}.json"))
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def pieces(length: int, limit: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole if it fits, else full ones after a first that may be shorter."""
    first = length % limit or limit
    return [(0, first), *((start, limit) for start in range(first, length, limit))]


def best_two_fit(lengths: np.ndarray, limit: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of every piece.

    A sequence is filled greedily, each time with the longest unpacked piece
    that fits. If a gap is left, its smallest piece gives way to two unpacked
    pieces that fit the widened gap more tightly, if there are such. Lengths
    are between 1 and `limit`; pieces of one length are interchangeable, so
    the search runs over the lengths still at hand.
    """
    order = np.argsort(lengths, kind="stable")
    sizes, starts = np.unique(lengths[order], return_index=True)
    waiting = {int(s): list(x) for s, x in zip(sizes, np.split(order, starts[1:]), strict=True)} if len(lengths) else {}
    at_hand = [int(s) for s in sizes]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(size: int) -> int:
        held = waiting[size]
        item = held.pop()
        if not held:
            at_hand.remove(size)
        return item

    def put_back(size: int, item: int) -> None:
        if not waiting[size]:
            at_hand.insert(bisect_right(at_hand, size), size)
        waiting[size].append(item)

    number = 0
    while at_hand:
        packed, gap = [], limit
        while gap and (k := bisect_right(at_hand, gap)):
            size = at_hand[k - 1]
            packed.append((size, take(size)))
            gap -= size
        if gap and at_hand:
            small, item = packed.pop()
            pair = _tightest_pair(at_hand, waiting, gap + small, small)
            if pair:
                packed += [(size, take(size)) for size in pair]
                put_back(small, item)
            else:
                packed.append((small, item))
        at = 0
        for size, item in packed:
            sequence[item], offset[item] = number, at
            at += size
        number += 1
    return sequence, offset


def _tightest_pair(at_hand: list[int], waiting: dict[int, list[int]], room: int, least: int) -> tuple[int, int] | None:
    """The two waiting lengths with the largest sum that fits into `room` and exceeds `least`."""
    best, pair, low, high = least, None, 0, bisect_right(at_hand, room - 1) - 1
    while low <= high and best < room:
        a, b = at_hand[low], at_hand[high]
        if a + b > room:
            high -= 1
            continue
        if a + b > best and (low < high or len(waiting[a]) > 1):
            best, pair = a + b, (a, b)
        low += 1
    return pair


def _cut(folder: str, limit: int) -> Callable[[Iterable], Iterator]:
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        for part, texts in text_slices(batches):
            rows, out = [], []
            for row, text in enumerate(texts):
                ids = np.append(encode(text), END_ID).astype("<u4")
                for number, (start, length) in enumerate(pieces(len(ids), limit)):
                    rows.append(row)
                    out.append((number, start, length, crc32(ids[start : start + length].tobytes())))
            columns = np.array(out, np.int64).T
            arrays = [part.column("doc_id").take(pa.array(rows)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return run


def pack(docs: DataFrame, tokenizer_folder: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place: sequence_id and offset.

    A document is its token ids and an end id; only one longer than `limit` is
    cut. Full pieces are sequences of their own. The others are dealt by a
    hash into groups of about 100,000 which are packed apart, so that no task
    grows with the input and at most one sequence a group stays ill-filled.
    Null texts count as empty, which is the end id alone; repeated rows are
    packed as often as they come; an empty table gives no sequences. The
    tokenizer's folder must be readable by every executor.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    cut = stored(rows.mapInArrow(_cut(tokenizer_folder, limit), schema), "pieces")
    short = cut.where(F.col("length") < limit)
    groups = max(LEAST_GROUPS, -(-short.count() // GROUP_PIECES))
    names = [*cut.columns, "sequence_id", "offset"]

    def place(table: pa.Table) -> pa.Table:
        number, offset = best_two_fit(table.column("length").to_numpy(), limit)
        group = table.column("pack_group")[0].as_py()
        placed = table.drop_columns("pack_group")
        return pa.Table.from_arrays([*placed.columns, pa.array(number * groups + group), pa.array(offset)], names)

    dealt = short.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "ids_crc32"), F.lit(groups)))
    packed = dealt.groupBy("pack_group").applyInArrow(place, f"{schema}, sequence_id long, offset long")
    full = cut.where(F.col("length") == limit).withColumn("sequence_id", -1 - F.monotonically_increasing_id())
    return packed.unionByName(full.withColumn("offset", F.lit(0).cast("long")))
