"""Secrets in texts: three fixed patterns, and a conditional random field that tags tokens.

The patterns always count. The field learns from them on a bounded sample what
a secret looks like and where it stands, and so finds secrets that no pattern
describes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm import crf
from ordersight.llm.common import text_slices

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")

TRAINING_DOCS = 2000
TRAINING_LINES = 2500
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
#: Tokens are runs without white space, quotes, brackets, commas, colons, semicolons and equals signs.
BETWEEN = b"\"'<>(){}[],;:="
TOKEN = re.compile(r"""[^\x20\x09-\x0D"'<>(){}\[\],;:=]+""")
_SPACED = bytes(32 if c in BETWEEN else c for c in range(256))
LETTER = re.compile("[A-Za-z0-9]")
LETTERS = [*"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"]
WORD_SLOTS = 512
SHAPES = 6 * 4 * 16
FILE_KINDS = 4
#: Feature numbers: the token's shape, the shapes and words beside it, and the file.
OFFSETS = np.cumsum([0, SHAPES, SHAPES, SHAPES, WORD_SLOTS, WORD_SLOTS])
N_FEATURES = int(OFFSETS[-1]) + FILE_KINDS
KNOWN_WORDS = 500_000

Span = tuple[int, int, str]


def _place(span: Span) -> tuple[int, int]:
    """Spans are sorted by start, then kind."""
    return span[0], KINDS.index(span[2])


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of all pattern matches that are long enough, by start, then kind."""
    found, lower = [], text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=_place)


def _shape(word: bytes) -> int:
    """Length class, entropy class and the kinds of characters of a token, as one number."""
    n = len(word)
    size = (n > 5) + (n > 11) + (n > 19) + (n > 31) + (n > 63)
    if word.isalpha() and word.islower():
        return size * 64 + 4
    kinds = (word.translate(None, b"0123456789") != word) + 2 * (word != word.lower())
    kinds += 4 * (word != word.upper()) + 8 * (not word.translate(None, b"-_+/").isalnum())
    bits = 0.0 if n < 12 else -sum(c / n * log2(c / n) for c in Counter(word).values())
    return size * 64 + ((bits > 2.5) + (bits > 3.2) + (bits > 3.8)) * 16 + kinds


class Words(dict):
    """Numbers words as they come and keeps each one's shape and a small hash of its letters."""

    def __init__(self) -> None:
        super().__init__()
        self.shapes: list[int] = [_shape(b"")]
        self.slots: list[int] = [0]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.shapes)
        self.shapes.append(_shape(word))
        self.slots.append(crc32(word.lower()) % WORD_SLOTS)
        return number


def _file_kind(text: bytes) -> int:
    """Whether a text has assignments, and whether it has braces, as code and settings do."""
    return (b" = " in text or b'="' in text) + 2 * (b"{" in text)


def token_features(texts: list[str], words: Words | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all tokens, the number of tokens of each line, and of lines of each text.

    `words` may be kept from call to call, to look at each word once.
    """
    words = Words() if words is None else words
    raw = [t.encode("utf-8", "replace") for t in texts]
    lines = [[x.split() for x in t.translate(_SPACED).split(b"\n")] for t in raw]
    n_lines = np.array([len(x) for x in lines], np.int64)
    counts = np.array([len(x) for text in lines for x in text], np.int64)
    tokens = chain.from_iterable(chain.from_iterable(lines))
    own = np.fromiter(map(words.__getitem__, tokens), np.int32, int(counts.sum()))
    ends = np.cumsum(counts)[counts > 0]
    before, after = np.roll(own, 1), np.roll(own, -1)
    before[ends - counts[counts > 0]] = 0
    after[ends - 1] = 0
    shapes, slots = np.array(words.shapes, np.int32), np.array(words.slots, np.int32)
    kinds = np.repeat(np.repeat(np.array([_file_kind(t) for t in raw], np.int32), n_lines), counts)
    columns = [shapes[own], shapes[before], shapes[after], slots[before], slots[after], kinds]
    return np.stack([c + np.int32(o) for c, o in zip(columns, OFFSETS, strict=True)], 1), counts, n_lines


def _secrets(text: str) -> list[tuple[int, int]]:
    """The secret parts of a text's pattern matches, without the word that names them."""
    named = [m.span(2) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return named + [s[:2] for s in pattern_spans(text) if s[2] != "assign"]


def _taught_tags(text: str) -> np.ndarray:
    """Tags of a text's tokens from its pattern matches."""
    starts = np.array([m.start() for m in TOKEN.finditer(text)], np.int64)
    tags = np.zeros(len(starts), np.int64)
    for a, b in _secrets(text):
        held = np.flatnonzero((starts >= a) & (starts < b))
        tags[held] = INSIDE
        tags[held[:1]] = BEGIN
    return tags


def _respelled(line: str, rng: np.random.Generator) -> str:
    """The line with its first secret written anew in letters of both cases, half the time with digits."""
    a, b = _secrets(line)[0]
    return line[:a] + "".join(rng.choice(LETTERS[: rng.choice([52, 62])], rng.integers(20, 65))) + line[b:]


def _shouted(line: str, rng: np.random.Generator) -> str:
    """The line with words in capitals, run together, or with marks behind them, as in careless or damaged texts."""
    words = [w.upper() if rng.random() < 0.6 else w for w in line.split(" ")]
    return "".join(w + rng.choice([" ", " ", "", "!! ", "### ", ". "]) for w in words)


def _with_secret(line: str, rng: np.random.Generator) -> tuple[str, str]:
    """The line with a made-up secret between two of its words, and that secret."""
    words, secret = line.split(" "), "".join(rng.choice(LETTERS[: rng.choice([52, 62, 62])], rng.integers(20, 65)))
    words.insert(rng.integers(len(words) + 1), secret)
    return " ".join(words), secret


def fit_tagger(texts: list[str], lines: int = TRAINING_LINES) -> crf.Chain | None:
    """Learn token tags from at most `lines` lines of texts; None if no pattern matches there.

    Lines with a match come first. Each is also taught with its secret spelled
    in another alphabet, and with that secret alone between the words around
    it, so that the tagger learns the look of secrets and not one pattern.
    """
    rng = np.random.default_rng(0)
    every = [line for t in texts for line in t.split("\n") if len(line) < 5000]
    found = [line for line in every if _secrets(line)][: lines // 4]
    if not found:
        return None
    plain = [line for line in every if not pattern_spans(line)][: lines - 3 * len(found)]
    tags = [_taught_tags(line) for line in found]
    for k, line in enumerate(plain):
        secret = None
        if k % 3 == 0:
            line, secret = _with_secret(line, rng)
        elif k % 3 == 1:
            line = _shouted(line, rng)
        plain[k] = line
        tags.append(np.array([BEGIN if t == secret else OUTSIDE for t in TOKEN.findall(line)], np.int64))
    for line in found:
        again = _respelled(line, rng)
        a, b = _secrets(again)[0] if _secrets(again) else (0, 0)
        bare = ASSIGN.sub(lambda m: m[2], again)
        if b > a:
            secret = again[a:b]
            for text in (again, bare):
                tokens = TOKEN.findall(text)
                tags.append(np.array([BEGIN if secret in t else OUTSIDE for t in tokens], np.int64))
                plain.append(text)
    features, counts, _ = token_features(found + plain)
    return crf.fit(features, np.concatenate(tags), counts, N_FEATURES, 3, rounds=100, rate=0.3, ridge=1e-5)


def train(docs: DataFrame, rows: int = TRAINING_DOCS) -> crf.Chain | None:
    """Fit the tagger on at most `rows` texts: half with a likely secret, half chosen from all.

    Texts are chosen by a hash of their id, and only texts of up to 20,000
    characters teach it; all texts are scanned later, whole. The choice moves
    ids alone, so the driver gets no more than the chosen texts.
    """
    short = docs.select("doc_id", "text").where((F.length("text") <= 20_000) & F.col("doc_id").isNotNull())
    likely = F.lower("text").rlike(r"(?:password|passwd|secret|token|api_?key)[\"']? *[:=]|akia[a-z0-9]{16}|[0-9a-f]{24}")
    parts = [p.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2) for p in (short.where(likely), short)]
    chosen = parts[0].unionByName(parts[1]).distinct()
    return fit_tagger([r.text for r in short.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").select("text").collect()])


def _tagged_spans(text: str, tags: np.ndarray, known: list[Span]) -> list[Span]:
    """Runs of tagged tokens that reach beyond the known spans."""
    tokens, spans = list(TOKEN.finditer(text)), []
    for i in np.flatnonzero(tags):
        if tags[i] == INSIDE and spans and spans[-1][2] == i - 1:
            spans[-1][1:] = [tokens[i].end(), i]
        else:
            spans.append([tokens[i].start(), tokens[i].end(), i])
    return [(a, b, "tagged") for a, b, _ in spans if not any(s <= a and b <= e for s, e, _ in known)]


def _cut_secrets(text: str, known: list[Span]) -> list[Span]:
    """Each pattern match that ends inside a token, up to the token's end, if letters or digits are left there.

    A pattern stops at the first character outside its alphabet, but the
    secret goes on.
    """
    rests = {(start, token.end()) for start, end, _ in known if (token := TOKEN.match(text, end)) and LETTER.search(text, end, token.end())}
    return [(a, b, "tagged") for a, b in rests if not any(s <= a and b <= e for s, e, _ in known)]


def find_secrets(texts: list[str], tagger: crf.Chain | None, words: Words | None = None) -> list[list[Span]]:
    """All spans of each text, by start: pattern matches, and what the tagger adds."""
    found = [pattern_spans(t) for t in texts]
    found = [sorted(f + _cut_secrets(t, f), key=_place) if f else f for t, f in zip(texts, found, strict=True)]
    if tagger is None or not texts:
        return found
    features, counts, n_lines = token_features(texts, words)
    tags = crf.best_tags(tagger, tagger.scores(features), counts)
    ends = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(n_lines)])]
    for k in np.unique(np.searchsorted(ends, np.flatnonzero(tags), "right") - 1):
        added = _tagged_spans(texts[k], tags[ends[k] : ends[k + 1]], found[k])
        found[k] = sorted(found[k] + added, key=_place)
    return found


def _scanned(batches: Iterable[pa.RecordBatch], tagger: crf.Chain | None) -> Iterator[tuple]:
    """Parts of the batches with their texts and spans."""
    words = Words()
    for part, texts in text_slices(batches):
        if len(words) > KNOWN_WORDS:
            words = Words()
        yield part, texts, find_secrets(texts, tagger, words)


def secret_spans(docs: DataFrame, tagger: crf.Chain | None) -> DataFrame:
    """(doc_id, spans) of every row; spans are structs of start, end and kind in code points.

    Null and empty texts have no spans; repeated rows are scanned alike.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, found in _scanned(batches, tagger):
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in s] for s in found]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by [secret]; overlapping spans become one."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_documents(docs: DataFrame, tagger: crf.Chain | None) -> DataFrame:
    """All rows and columns, with the secrets in `text` replaced and `n_chars`, if there, brought up to date."""
    names = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, found in _scanned(batches, tagger):
            clean = [redact(t, s) if s else t for t, s in zip(texts, found, strict=True)]
            nulls = part.column("text").is_null().to_pylist()
            columns = {n: part.column(n) for n in names}
            columns["text"] = pa.array([None if n else t for n, t in zip(nulls, clean, strict=True)], part.schema.field("text").type)
            if "n_chars" in names:
                kept = columns["n_chars"].to_pylist()
                sizes = [k if c == t else len(c) for k, c, t in zip(kept, clean, texts, strict=True)]
                columns["n_chars"] = pa.array(sizes, part.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    return docs.mapInArrow(run, docs.schema)
