"""Chat formatting: conversations as training text, with a mask of what the model should learn to write.

Control strings such as ``<|im_end|>`` that stand inside a text are escaped, so a message can
never end its own turn, and the formatted text can be read back without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.templates import Piece, compile_template

TEMPLATE = (
    "{% for m in messages %}<|im_start|>{{ m.role | line | escape }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
FORMATTED = "conv_id long, part long, text string, trained array<struct<start: long, end: long>>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
BATCH_CHARS = 1 << 22


def escape(text: str) -> str:
    """Put a backslash into every ``<|``; one that already has backslashes gets one more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def one_line(text: str) -> str:
    """Line breaks and backslashes as two characters each."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def many_lines(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


@lru_cache(maxsize=8)
def compiled(template: str):
    return compile_template(template, {"escape": escape, "unescape": unescape, "line": one_line, "trim": str.strip})


def _by_message(pieces: Iterable[Piece], count: list[int]) -> Iterator[list[Piece]]:
    """Pieces in groups that belong to one message, told apart by the number of messages read."""
    group: list[Piece] = []
    at = 1
    for piece in pieces:
        if count[0] > at:
            yield group
            group, at = [], count[0]
        group.append(piece)
    yield group


def _render(template: str, messages: Iterator[dict]) -> Iterator[tuple[str, list[dict]]]:
    """Formatted text of each message, with the ranges that are trained on."""
    count = [0]

    def counted() -> Iterator[dict]:
        for message in messages:
            count[0] += 1
            yield message

    for group in _by_message(compiled(template)(counted()), count):
        trained, at = [], 0
        for text, marked in group:
            if marked and text:
                trained.append({"start": at, "end": at + len(text)})
            at += len(text)
        yield "".join(text for text, _ in group), trained


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            yield from batch.slice(at, 256).to_pylist()


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Formatted text of each conversation, one row per message; its parts in order are the whole text.

    ``turns`` has conv_id, turn, role and text.  Messages are ordered by turn; equal turns by
    role and text.  A null role or text is empty, rows without a conv_id form one
    conversation, and other columns are ignored.  ``trained`` has the character ranges
    inside generation blocks.  A conversation is streamed, however long it is, and the
    parts leave in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for conv_id, messages in groupby(_rows(batches), lambda r: r["conv_id"]):
            for part, (text, trained) in enumerate(_render(template, messages)):
                out.append({"conv_id": conv_id, "part": part, "text": text, "trained": trained})
                size += len(text)
                if size > BATCH_CHARS or len(out) == 10_000:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("trained", spans)])
    empty = F.lit("")
    rows = turns.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(run, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, read from its formatted parts as they leave ``format_conversations``.

    ``turns_sha256`` covers role and text of every turn with a line break after each,
    ``loss_sha256`` all text under the mask; both are taken from unescaped text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, parts in groupby(_rows(batches), lambda r: r["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for part in parts:
                chars += len(part["text"])
                for role, text in TURN.findall(part["text"]):
                    n_turns += 1
                    turns.update(f"{many_lines(unescape(role))}\n{unescape(text)}\n".encode())
                for span in part["trained"]:
                    text = unescape(part["text"][span["start"] : span["end"]])
                    loss_chars += len(text)
                    loss.update(text.encode())
            out.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(out) == 10_000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        names = [x.split()[0] for x in DIGESTS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return formatted.mapInArrow(run, DIGESTS)
