"""Shards, runs of words and dataset manifests on small made-up rows, against brute force."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight.llm import contiguous_shards, merkle_manifest, periodic_runs
from ordersight.llm.queries import received_rows_report, run_report

DOCS = "doc_id long, source string, lang string, n_chars long, text string, shard int, path string"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with repeated, null, empty and long texts, rows without id or source, and clashing extra columns."""
    texts = [f"Text {i % 70} " + "x" * (i % 9) for i in range(300)] + [None, "", "a b " * 40_000, "é ü ñ", "\n\t "]
    rows = [(i, f"s{i % 3}" if i % 50 else None, "en", len(t or ""), t, 5, "p") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "s1", None, None, "no id", 5, "p"), (900, "alone", None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least size of the largest of so many runs, by trying every place for the last cut."""
    best = [0, *(sum(sizes[:k]) for k in range(1, len(sizes) + 1))]
    for _ in range(shards - 1):
        best = [0, *(min(max(best[j], sum(sizes[j:k])) for j in range(k)) for k in range(1, len(sizes) + 1))]
    return best[-1]


@pytest.mark.parametrize("count,shards,block_bits", [(80, 5, 3), (80, 5, 14), (60, 12, 4), (4, 6, 4), (1, 3, 4)])
def test_cuts_give_the_smallest_capacity(spark, count, shards, block_bits):
    made = random.Random(count)
    rows = sorted((made.getrandbits(63), made.choice([9, 60, 500]) + made.randrange(50)) for _ in range(count))
    layout = contiguous_shards.plan_layout(spark.createDataFrame(rows, "key long, size long"), shards, block_bits)
    held = [(key, size) for key, size in rows if key not in layout.alone]
    filled: dict[int, int] = {}
    for key, size in held:
        place = sum(key >= cut for cut in layout.cuts)
        filled[place] = filled.get(place, 0) + size
    assert len(layout.alone) + len(layout.cuts) < shards or not held
    if held:
        assert max(filled.values()) == smallest_capacity([size for _, size in held], shards - len(layout.alone))


def test_shards_keep_equal_texts_together_and_number_rows(docs):
    given = sorted((r.doc_id or -1, len((r.text or "").encode()) + 8) for r in docs.collect())
    rows = contiguous_shards.assign_shards(docs, 6).collect()
    assert sorted((r.doc_id or -1, r.size) for r in rows) == given
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len({(texts[r.doc_id], r.shard) for r in rows}) == len(set(texts.values()))
    for shard in range(6):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    again = contiguous_shards.assign_shards(docs.where("doc_id is not null").repartition(7), 6).collect()
    first = contiguous_shards.assign_shards(docs.where("doc_id is not null"), 6).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def runs_of(words: list[int], least: int) -> list[tuple[int, int, int]]:
    """Every run, by comparing each word with the one a period later."""
    found: list[tuple[int, int, int]] = []
    for period in range(1, len(words) // 2 + 1):
        equal = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = None
        for at, same in enumerate(equal):
            if same and start is None:
                start = at
            if not same and start is not None:
                length = at - start + period
                smaller = any(period % p == 0 and s <= start and start + length <= s + n for s, n, p in found)
                if length >= max(least, 2 * period) and not smaller:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force():
    made = random.Random(4)
    for _ in range(600):
        words = [made.randrange(made.choice([1, 2, 4])) for _ in range(made.randrange(1, 50))]
        longest = [max(n for n in range(1, len(words) - k + 1) if all(words[k + j : k + n] > words[k : k + n] for j in range(1, n))) for k in range(len(words))]
        assert periodic_runs.lyndon_lengths(words) == longest
        for least in (2, 12):
            assert periodic_runs.find_runs(np.array(words), least) == runs_of(words, least)
            assert periodic_runs.text_runs([b"%d" % w for w in words], least) == runs_of(words, least)


def test_runs_are_cut_to_one_period(docs, spark):
    text = "so it goes " * 5 + "and ends"
    rows = spark.createDataFrame([(1, text), (2, "so it goes and ends"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: (r.runs, r.collapsed) for r in periodic_runs.repeated_runs(rows).collect()}
    assert found == {1: ([(0, 15, 3)], "so it goes and ends"), 2: ([], "so it goes and ends"), 3: ([], "")}
    report = {r.doc_id: r for r in run_report(rows).collect()}
    assert (report[1].n_runs, report[1].start, report[1].length, report[1].period, report[1].exponent_milli) == (1, 0, 15, 3, 5000)
    assert report[1].runs_sha256 == sha256(b"0,15,3\n").hexdigest() and report[1].collapsed_sha256 == report[2].collapsed_sha256
    assert report[3].start is None and report[3].runs_sha256 == sha256(b"").hexdigest()
    whole = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(whole) == docs.select("doc_id").distinct().count() and whole[302].length == 80_000


def hexdigest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [hexdigest("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0]


def test_manifest_root_and_proofs(docs):
    given: dict = {}
    for r in docs.collect():
        fields = (r.doc_id, r.source, r.lang, r.n_chars, r.text)
        leaf = hexdigest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))
        given.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id or 0, leaf))
    trees = [root_of([leaf for *_, leaf in sorted(given[s])]) for s in sorted(given, key=lambda s: (s is not None, s or ""))]
    changed = F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    rows = received_rows_report(docs, merkle_manifest.row_digest(text=changed)).collect()
    assert len(rows) == docs.count() and {r.root for r in rows} == {root_of(trees)} and {r.subroot for r in rows} == set(trees)
    altered = {r.doc_id for r in docs.collect() if r.doc_id is not None and r.doc_id % 4 == 0 and r.text is not None}
    assert {r.doc_id for r in rows if not r.verified} == altered


def test_proofs_of_some_rows(docs):
    manifest = merkle_manifest.build_manifest(docs)
    some = merkle_manifest.add_proofs(manifest, manifest.leaves.where("doc_id in (7, 900)")).withColumn("root", merkle_manifest.fold("leaf"))
    assert {(r.doc_id, r.root) for r in some.collect()} == {(7, manifest.root), (900, manifest.root)}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert contiguous_shards.assign_shards(none).count() == 0
    assert run_report(none).count() == 0
    assert received_rows_report(none, merkle_manifest.row_digest()).count() == 0
