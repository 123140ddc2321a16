"""Format conversations for training with a compiled template, and read them back."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.chat_template import Piece, compile_template

#: Strings that steer chat models in common formats; texts must not hold them as they are.
CONTROLS = ("<|start|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
#: Put behind the first character of a control string; where a text has it, it is doubled.
GUARD = "⁠"
TEMPLATE = (
    "{% for message in messages %}<|start|>{{ message.role | escape }}<|text|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)

_CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
_TURN = re.compile(r"<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Break every control string in a text, so that `unescape` gives the text back."""
    if GUARD in text:
        text = text.replace(GUARD, GUARD + GUARD)
    return _CONTROL.sub(lambda m: m[0][0] + GUARD + m[0][1:], text)


def unescape(text: str) -> str:
    """Undo `escape`: of two guards one stays, and a single one goes."""
    return re.sub(f"{GUARD}({GUARD}?)", r"\1", text) if GUARD in text else text


@dataclass
class Formatted:
    """What is read back from one formatted conversation, gathered turn by turn."""

    turns: int = 0
    chars: int = 0
    own_chars: int = 0
    all_turns: object = field(default_factory=sha256)
    own_text: object = field(default_factory=sha256)

    def read(self, pieces: Iterable[Piece]) -> Formatted:
        """Take formatted pieces; only the turn that is not yet complete is held."""
        waiting = ""
        for text, own in pieces:
            self.chars += len(text)
            if own:
                plain = unescape(text)
                self.own_chars += len(plain)
                self.own_text.update(plain.encode())
            waiting += text
            if text.endswith("<|end|>\n"):
                at = 0
                for turn in _TURN.finditer(waiting):
                    role, said = map(unescape, turn.groups())
                    self.all_turns.update(f"{role}\n{said}\n".encode())
                    self.turns, at = self.turns + 1, turn.end()
                waiting = waiting[at:]
        return self


def _messages(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            yield from batch.slice(start, 1000).to_pylist()


def _by_conversation(turns: DataFrame) -> DataFrame:
    """Turns brought together by conversation, in order; nulls in role or text are empty."""
    empty = F.lit("")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce(F.col("role").cast("string"), empty).alias("role"),
        F.coalesce(F.col("text").cast("string"), empty).alias("text"),
    )
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def format_conversations(turns: DataFrame, template: str = TEMPLATE, part_chars: int = 1_000_000, values: Mapping[str, str] | None = None) -> DataFrame:
    """(conv_id, part, text, own) of every conversation, rendered with a template and the further `values` it may use.

    `own` lists the spans that the model wrote, as start and end in code points
    of the text. A conversation of over `part_chars` characters comes in
    several parts, to be put together by their numbers. Turns without conv_id
    are one conversation without id; turns with equal numbers are ordered by
    role and text.
    """
    names = ["conv_id", "part", "text", "own"]
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def row(conv_id: int | None, part: int, texts: list[str], own: list[dict]) -> pa.RecordBatch:
        columns = [pa.array([conv_id], pa.int64()), pa.array([part], pa.int32()), pa.array(["".join(texts)]), pa.array([own], spans)]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, escape, values)
        for conv_id, messages in groupby(_messages(batches), key=lambda m: m["conv_id"]):
            part, size, texts, own = 0, 0, [], []
            for text, is_own in render(messages):
                if size and size + len(text) > part_chars:
                    yield row(conv_id, part, texts, own)
                    part, size, texts, own = part + 1, 0, [], []
                if is_own:
                    own.append({"start": size, "end": size + len(text)})
                texts.append(text)
                size += len(text)
            yield row(conv_id, part, texts, own)

    return _by_conversation(turns).mapInArrow(run, "conv_id long, part int, text string, own array<struct<start: long, end: long>>")


def _pieces(row: dict) -> Iterator[Piece]:
    at = 0
    for span in row["own"]:
        yield row["text"][at : span["start"]], False
        yield row["text"][span["start"] : span["end"]], True
        at = span["end"]
    yield row["text"][at:], False


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns, texts under the loss mask and sizes, as read from formatted conversations.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars): the first digest is over role, line break, text and line
    break of each turn, the second over all text that the model wrote.
    """
    kinds = {"conv_id": "long", "n_turns": "long", "turns_sha256": "string", "loss_chars": "long", "loss_sha256": "string", "formatted_chars": "long"}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conv_id, parts in groupby(_messages(batches), key=lambda m: m["conv_id"]):
            found = Formatted().read(chain.from_iterable(map(_pieces, parts)))
            rows.append((conv_id, found.turns, found.all_turns.hexdigest(), found.own_chars, found.own_text.hexdigest(), found.chars))
            if len(rows) == 10_000:
                yield _batch(rows, kinds)
                rows = []
        if rows:
            yield _batch(rows, kinds)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(run, ", ".join(f"{n} {k}" for n, k in kinds.items()))


def _batch(rows: list[tuple], kinds: dict[str, str]) -> pa.RecordBatch:
    types = [pa.int64() if k == "long" else pa.string() for k in kinds.values()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], list(kinds))
