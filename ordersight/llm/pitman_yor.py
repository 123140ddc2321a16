"""A hierarchical Pitman-Yor language model over whole corpora.

The words that follow a word sit in a Chinese restaurant of their own. The
restaurants of words with one ending, the last two bytes without punctuation,
share a parent, in which each of their tables is a customer; so do the endings'
restaurants in turn. The root falls back on a uniform choice among all words.
Restaurants are addressed by a hash: there are 1,024 for endings, and 1,024
under each for words. Rare words may so share one with others of their ending.
This bounds what every task must know of the whole, however large the corpus.

All discounts are one half. The number of ways to seat customers then has a
closed form, and Gibbs sampling needs only the customers and tables of each
word in each restaurant, not who sits where.

Words are dealt to shares by their hash, and texts are kept in blocks of
bounded size. A block asks every share for the words that it holds and gets
their seat counts back, so neither side ever holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.common import id_remainder, stored, text_slices

BLOCK_CHARS = 8_000_000
SHARE_WORDS = 400_000
#: Restaurants for endings, and for words under each of them.
ENDINGS, WORDS_OF_ENDING = 1 << 10, 1 << 10
CONTEXTS = ENDINGS * WORDS_OF_ENDING
#: How strongly a word's, an ending's and the root restaurant lean on what is above them.
WORD_STRENGTH, ENDING_STRENGTH, ROOT_STRENGTH = 2.0, 20.0, 1.0
BURN_IN, SAMPLES = 4, 6
#: Above so many likely tables, their number is drawn from a normal distribution.
MANY_TABLES = 40
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SPLIT, HELD_OUT = 7, 2


class _Vocabulary(dict):
    """Numbers the words of a block; number 0 is the end of a text."""

    def __init__(self) -> None:
        super().__init__({b"": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def ending(word: bytes) -> int:
    """The last two bytes of a word without punctuation; 0 for the end of a text."""
    return int.from_bytes((word.rstrip(PUNCTUATION) or word)[-2:], "big")


def contexts_of(hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """The restaurant of what follows each word, from the word's hash and ending."""
    mixed = endings.astype(np.int64) * 40503 % (1 << 16) * ENDINGS >> 16
    return mixed * WORDS_OF_ENDING + (hashes >> np.uint64(40)).astype(np.int64) % WORDS_OF_ENDING


def pack(values: np.ndarray) -> bytes:
    """Compress numbers, all their first bytes before all their second ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    """Undo `pack`."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _short(values: np.ndarray) -> np.ndarray:
    """Seat counts to about four digits, which take less room."""
    return ((values.astype(np.float32).view(np.uint32) + 0x400) & 0xFFFFF800).view(np.float32)


def _encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn texts into blocks: word numbers, and each numbered word's hash and ending."""
    names = ["doc_ids", "held_out", "lengths", "codes", "words", "endings", "n_words"]
    for part, texts in text_slices(batches, BLOCK_CHARS):
        known = _Vocabulary()
        codes = []
        for text in texts:
            words = text.encode("utf-8", "replace").lower().split()
            words.append(b"")
            codes.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))
        lengths = np.array([len(c) for c in codes], np.int32)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
        endings = np.fromiter(map(ending, known), np.uint16, len(known))
        columns = [part.column("doc_id").to_pylist(), part.column("held_out").to_pylist(), lengths]
        binary = [pack(np.concatenate(codes)), pack(hashes), pack(endings)]
        arrays = [*(pa.array([c]) for c in columns), *(pa.array([b], pa.binary()) for b in binary), pa.array([len(known)], pa.int64())]
        arrays[0] = arrays[0].cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(arrays, names)


class Block:
    """A block's tokens as places in its sorted list of distinct (word, context) cells."""

    def __init__(self, row: dict) -> None:
        codes = unpack(row["codes"], np.uint32).astype(np.int64)
        self.words = unpack(row["words"], np.uint64)
        self.lengths = np.array(row["lengths"], np.int64)
        context = contexts_of(self.words, unpack(row["endings"], np.uint16))
        before = np.concatenate([[0], codes[:-1]])
        cells, self.token_cell = np.unique(codes * CONTEXTS + context[before], return_inverse=True)
        self.cell_word, self.cell_context = cells // CONTEXTS, cells % CONTEXTS
        taught = np.repeat(~np.array(row["held_out"], bool), self.lengths)
        self.counts = np.bincount(self.token_cell[taught], minlength=len(cells))

    def dealt(self, shares: int) -> tuple[np.ndarray, np.ndarray]:
        """Words and cells in the order of their shares."""
        share = (self.words % np.uint64(shares)).astype(np.int64)
        return np.argsort(share, kind="stable"), np.argsort(share[self.cell_word], kind="stable")


def _group_starts(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Whether each cell is the first of its word and ending, in lists sorted by word and context."""
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (context[1:] // WORDS_OF_ENDING != context[:-1] // WORDS_OF_ENDING)
    return new


def _ask(shares: int):
    """From each block, one row for every share: its words, and their contexts and counts in training texts."""
    names = ["share", "block", "words", "cells", "contexts", "counts"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                words, cells = block.dealt(shares)
                share = (block.words[words] % np.uint64(shares)).astype(np.int64)
                per_word = np.bincount(block.cell_word, minlength=len(words))[words].astype(np.uint32)
                present, first = np.unique(share, return_index=True)
                word_cuts = np.append(first, len(words))
                cell_cuts = np.concatenate([[0], np.cumsum(per_word, dtype=np.int64)])[word_cuts]
                contexts, counts = block.cell_context[cells].astype(np.uint32), block.counts[cells].astype(np.uint32)
                hashes = block.words[words]
                cut = lambda x, at: pa.array([pack(x[a:b]) for a, b in zip(at, at[1:], strict=False)], pa.binary())
                columns = [pa.array(present), pa.array([row["block"]] * len(present), pa.int64()), cut(hashes, word_cuts), cut(per_word, word_cuts), cut(contexts, cell_cuts), cut(counts, cell_cuts)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def draw_tables(customers: np.ndarray, weight: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw at how many tables the customers of each cell sit, `weight` being how strongly a new table attracts.

    The chance of t tables is in proportion to weight^t and to the number of
    ways to seat c customers at t tables, each way weighted by its discount of
    one half. From t to t + 1 tables it changes by the factor
    4 weight (c - t) / (t (2c - t - 1)). Where the likeliest number is above
    `MANY_TABLES`, a normal distribution of equal peak and curvature is used.
    """
    tables = np.minimum(customers, 1.0)
    at = np.flatnonzero(customers > 1)
    c, w = customers[at], weight[at]
    edge = 2 * c - 1 + 4 * w
    peak = 8 * w * c / (edge + np.sqrt(np.maximum(edge**2 - 16 * w * c, 0)))
    many = (peak > MANY_TABLES) & (c - peak > 1)
    t, n = peak[many], c[many]
    spread = 1 / np.sqrt(1 / (n - t) + 1 / t - 1 / (2 * n - t - 1))
    tables[at[many]] = np.clip(np.rint(t + 0.5 + spread * rng.standard_normal(len(t))), 1, n)
    at, c, w = at[~many], c[~many], w[~many]
    term, total, t = np.ones(len(c)), np.ones(len(c)), 1
    while len(at):
        factor = 4 * w * (c - t) / (t * np.maximum(2 * c - t - 1, 1))
        term = term * factor
        total = total + term
        t += 1
        tables[at[rng.random(len(at)) * total < term]] = t
        going = (c > t) & ((factor > 0.5) | (term > 1e-6 * total))
        at, c, w, term, total = at[going], c[going], w[going], term[going], total[going]
        if len(at) and total.max() > 1e200:
            term, total = term / total, np.ones(len(at))
    return tables


@dataclass
class Seats:
    """Mean seat counts: each cell's tables; customers and tables by word and ending; and those of each word in the root."""

    tables: np.ndarray
    group: np.ndarray
    group_customers: np.ndarray
    group_tables: np.ndarray
    root_customers: np.ndarray
    root_tables: np.ndarray


def sample_tables(word: np.ndarray, context: np.ndarray, count: np.ndarray, n_words: int, seed: int, shares: int = 1) -> Seats:
    """Gibbs sampling of the tables in all restaurants, averaged over samples.

    A cell is a word in a context, with `count` customers. Each sweep draws the
    tables of every cell afresh, given the parent's probability of the word
    without the cell's own tables; then those of the endings, and of the root.
    The words are one of `shares` random parts of all words. What other words
    have in a restaurant is therefore taken times the number of shares.
    """
    rng = np.random.default_rng(seed)
    c = count.astype(np.float64)
    groups, group = np.unique(word * ENDINGS + context // WORDS_OF_ENDING, return_inverse=True)
    of_word, of_ending = groups // ENDINGS, groups % ENDINGS
    add = lambda at, x, size: np.bincount(at, x, size)
    whole = lambda total, own: own + (total - own) * shares
    tables, middle, top = np.minimum(c, 1.0), np.ones(len(groups)), np.ones(n_words)
    sums = [np.zeros(len(c)), np.zeros(len(groups)), np.zeros(len(groups)), np.zeros(n_words), np.zeros(n_words)]
    for sweep in range(BURN_IN + SAMPLES if len(c) else 0):
        customers, root = add(group, tables, len(groups)), add(of_word, middle, n_words)
        new_word = (ROOT_STRENGTH + top.sum() * shares / 2) / (n_words * shares + 1)
        root_total = ROOT_STRENGTH + whole(root.sum(), root)
        chance = ((root - top / 2 + new_word) / root_total)[of_word]
        lean = ENDING_STRENGTH + whole(add(of_ending, middle, ENDINGS)[of_ending], middle) / 2
        all_customers = ENDING_STRENGTH + whole(add(of_ending, customers, ENDINGS)[of_ending], customers)
        others = customers[group] - tables
        above = np.maximum(others - np.minimum(middle[group], others) / 2, 0) + (lean * chance)[group]
        seats = WORD_STRENGTH + whole(add(context, tables, CONTEXTS)[context], tables) / 2
        tables = draw_tables(c, seats * above / all_customers[group], rng)
        customers = add(group, tables, len(groups))
        others = root[of_word] - middle
        above = np.maximum(others - np.minimum(top[of_word], others) / 2, 0) + new_word
        middle = draw_tables(customers, lean * above / root_total[of_word], rng)
        root = add(of_word, middle, n_words)
        top = draw_tables(root, np.full(n_words, new_word), rng)
        if sweep >= BURN_IN:
            for total, value in zip(sums, (tables, customers, middle, root, top), strict=True):
                total += value / SAMPLES
    return Seats(sums[0], group, *sums[1:])


def _seat(asked: pa.Table, shares: int) -> pa.Table:
    """Merge what blocks ask of one share, seat its customers, and answer every block in its own order.

    A row without block has the share's totals.
    """
    rows = asked.sort_by("block").to_pylist()
    parts = {name: [unpack(r[name], kind) for r in rows] for name, kind in (("words", np.uint64), ("cells", np.uint32), ("contexts", np.uint32), ("counts", np.uint32))}
    join = lambda name: np.concatenate(parts[name])
    hashes, word = np.unique(join("words"), return_inverse=True)
    cell_word = np.repeat(word, join("cells"))
    cells, place = np.unique(cell_word * CONTEXTS + join("contexts"), return_inverse=True)
    count = np.bincount(place, join("counts")).astype(np.int64)
    of_word, context = cells // CONTEXTS, cells % CONTEXTS
    held = count > 0
    known, known_word = np.unique(of_word[held], return_inverse=True)
    seats = sample_tables(known_word, context[held], count[held], len(known), int(rows[0]["share"]), shares)
    total, shared = np.bincount(of_word, count, len(hashes)).astype(np.int64), np.zeros(len(hashes))
    shared[known] = seats.root_customers - seats.root_tables / 2
    excess = np.zeros(len(cells))
    excess[held] = count[held] - seats.tables / 2
    # Cells that only held-out texts have take the counts of their word and ending, if training texts know these.
    group = np.cumsum(_group_starts(of_word, context)) - 1
    middle = np.zeros(group[-1] + 1)
    middle[group[held]] = (seats.group_customers - seats.group_tables / 2)[seats.group]

    seen, at = np.unique(context[held], return_inverse=True)
    by_context = [np.bincount(at, x, len(seen)) for x in (count[held], seats.tables)]
    endings = np.zeros(ENDINGS)
    np.add.at(endings, context[held] // WORDS_OF_ENDING, (seats.group_tables / np.maximum(np.bincount(seats.group), 1))[seats.group])
    sums = np.array([len(known), count.sum(), seats.root_customers.sum(), seats.root_tables.sum(), *endings])
    out = [(rows[0]["share"], None, pack(sums), pack(seen.astype(np.uint32)), pack(by_context[0].astype(np.float32)), pack(_short(by_context[1])))]
    first = cell_first = 0
    for r, words, contexts in zip(rows, parts["words"], parts["contexts"], strict=True):
        mine, cell = word[first : first + len(words)], place[cell_first : cell_first + len(contexts)]
        starts = _group_starts(of_word[cell], context[cell])
        out.append((r["share"], r["block"], pack(total[mine]), pack(_short(excess[cell])), pack(_short(middle[group[cell[starts]]])), pack(_short(shared[mine]))))
        first, cell_first = first + len(words), cell_first + len(contexts)
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
    return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], ["share", "block", "totals", "excess", "middle", "shared"])


@dataclass
class Totals:
    """Sums over all shares: known words, training tokens, the root's customers and tables, and those of all restaurants."""

    sums: np.ndarray
    ending_tables: np.ndarray
    customers: np.ndarray
    tables: np.ndarray

    def chances(self, context: np.ndarray, excess: np.ndarray, middle: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """The probability of words in contexts, from their customers less half their tables on each level."""
        types, _, root_customers, root_tables = self.sums
        ending = context // WORDS_OF_ENDING
        ending_customers = self.tables.reshape(ENDINGS, -1).sum(1, dtype=np.float64)
        root = (shared + (ROOT_STRENGTH + root_tables / 2) / (types + 1)) / (ROOT_STRENGTH + root_customers)
        parent = (middle + (ENDING_STRENGTH + self.ending_tables[ending] / 2) * root) / (ENDING_STRENGTH + ending_customers[ending])
        return (excess + (WORD_STRENGTH + self.tables[context] / 2) * parent) / (WORD_STRENGTH + self.customers[context])


def _totals(seated: DataFrame) -> Totals:
    """Add up the shares' totals; the result has at most 1,048,576 contexts."""
    head = 4 + ENDINGS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.zeros((2, head + CONTEXTS))
        for batch in batches:
            for row in batch.to_pylist():
                whole[0, :head] += unpack(row["totals"], np.float64)
                seen = head + unpack(row["excess"], np.uint32).astype(np.int64)
                whole[0, seen] += unpack(row["middle"], np.float32)
                whole[1, seen] += unpack(row["shared"], np.float32)
        at = np.flatnonzero(whole[0])
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(whole[0, at]), pa.array(whole[1, at])], ["at", "first", "second"])

    rows = seated.where("block is null").drop("share", "block").mapInArrow(run, "at int, first double, second double")
    found = rows.groupBy("at").agg(F.sum("first").alias("first"), F.sum("second").alias("second")).toArrow()
    whole = np.zeros((2, head + CONTEXTS))
    whole[:, found.column("at").to_numpy()] = [found.column(c).to_numpy() for c in ("first", "second")]
    return Totals(whole[0, :4], whole[0, 4:head], *whole[:, head:].astype(np.float32))


def _score(totals: Totals, shares: int):
    types, tokens = totals.sums[:2]
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        block = Block(row)
        words, cells = block.dealt(shares)
        told = answers.sort_by("share").to_pylist()
        join = lambda name, kind: np.concatenate([unpack(r[name], kind) for r in told])
        total, shared = np.empty(len(words), np.int64), np.empty(len(words))
        excess, middle = np.empty(len(cells)), np.empty(len(cells))
        total[words], shared[words] = join("totals", np.int64), join("shared", np.float32)
        excess[cells] = join("excess", np.float32)
        group = np.cumsum(_group_starts(block.cell_word[cells], block.cell_context[cells])) - 1
        middle[cells] = join("middle", np.float32)[group]
        chance = totals.chances(block.cell_context, excess, middle, shared[block.cell_word])
        base = np.log10((total + 1) / (tokens + types + 1))
        token_word = block.cell_word[block.token_cell]
        first = np.cumsum(block.lengths) - block.lengths
        add = lambda x: np.add.reduceat(x, first)
        columns = [
            pa.array(row["doc_ids"], pa.int64()),
            pa.array(row["held_out"]),
            pa.array(block.lengths),
            pa.array(add((total > 0)[token_word].astype(np.int64))),
            pa.array(np.full(len(first), int(tokens))),
            pa.array(add(base[token_word])),
            pa.array(add(np.log10(chance)[block.token_cell])),
        ]
        return pa.Table.from_arrays(columns, names)

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every document with a model of all documents that aren't held out.

    Held out are those whose id has a crc32 of 2 modulo 7. Returns doc_id,
    held_out, n_tokens (words and the end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under smoothed word counts),
    score (under the model) and perplexity. Probabilities use seat counts
    averaged over Gibbs samples. Null texts count as empty; rows without id
    are trained on; repeated rows count as often as they come; an empty table
    gives no rows.
    """
    held = F.coalesce(id_remainder("doc_id", SPLIT) == HELD_OUT, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), held.alias("held_out"))
    schema = "doc_ids array<long>, held_out array<boolean>, lengths array<int>, codes binary, words binary, endings binary, n_words long"
    blocks = stored(rows.mapInArrow(_encode, schema).withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    shares = int(-(-(blocks.agg(F.sum("n_words")).first()[0] or 1) // SHARE_WORDS))
    asked = blocks.mapInArrow(_ask(shares), "share long, block long, words binary, cells binary, contexts binary, counts binary")
    answer = "share long, block long, totals binary, excess binary, middle binary, shared binary"
    seated = stored(asked.groupBy("share").applyInArrow(lambda part: _seat(part, shares), answer), "seat-counts")
    score = _score(_totals(seated), shares)
    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = blocks.groupBy("block").cogroup(seated.where("block is not null").groupBy("block")).applyInArrow(score, result)
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
