"""Fill-in-the-middle training texts: a document's middle part moves to its end, behind markers.

Cuts fall between lines or between characters.  Texts are worked on as UTF-8 bytes, together
with a sparse index of the exceptions: where multi-byte characters begin, and how many bytes
each takes beyond one.  A binary search in it turns byte positions into character positions
and back, so spans of ASCII cost nothing per character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.words import slices, text_buffers
from stratum.session import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class CharacterIndex:
    """Positions of the characters in a run of UTF-8 bytes, by those of more than one byte."""

    def __init__(self, data: np.ndarray):
        self.byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.byte]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.before = np.concatenate([[0], np.cumsum(extra)])
        self.character = self.byte - self.before[:-1]

    def characters(self, byte: np.ndarray) -> np.ndarray:
        """How many characters begin before each byte position."""
        return byte - self.before[np.searchsorted(self.byte, byte)]

    def bytes(self, character: np.ndarray) -> np.ndarray:
        """The byte position at which each character begins."""
        return character + self.before[np.searchsorted(self.character, character)]


def draws(doc_id: int | None, seed: int) -> np.ndarray:
    """Four numbers below 2**32 that depend on the document's id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest[:16], ">u4").astype(np.int64)


def cut_positions(data: np.ndarray, at: np.ndarray, drawn: np.ndarray, by_line: bool, index: CharacterIndex) -> tuple[np.ndarray, ...]:
    """Number of units of each text, and the byte positions where its prefix and its middle end."""
    if by_line:
        breaks = np.flatnonzero(data == 0x0A) + 1
        first = np.searchsorted(breaks, at[:-1], "right")
        whole = np.searchsorted(breaks, at[1:], "right") - first
        filled = at[1:] > at[:-1]
        last = np.zeros(len(filled), bool)
        last[filled] = data[at[1:][filled] - 1] != 0x0A
        units = whole + last
    else:
        start = index.characters(at)
        units = np.diff(start)
    cuts = np.sort(drawn[:, :2] % (units + 1)[:, None], axis=1)
    if by_line:
        ends = np.concatenate([breaks, [0]])
        places = [np.where(k == 0, at[:-1], np.where(k > whole, at[1:], ends[np.minimum(first + k - 1, len(breaks))])) for k in cuts.T]
    else:
        places = [index.bytes(start[:-1] + k) for k in cuts.T]
    return units, places[0], places[1]


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, unit: str = "line") -> DataFrame:
    """One training text per row of ``docs``: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    A text has ``n`` units (``unit`` is line or character).  ``percent`` of the texts are cut
    at two places into prefix, middle and suffix.  ``spm_percent`` of these are written with
    the suffix first (form ``spm``), the others with the prefix first (``psm``).  The choices
    depend on id and seed, so a lost task repeats them.

    A text that is null (read as empty), empty or contains a marker itself stays ``plain``;
    its parts have no length.  Rows with a null id are all cut by the same draw, repeated
    rows alike, and other columns of ``docs`` are ignored.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unit must be line or character, not {unit}")

    def change(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part["text"].fill_null("")
        data, at = text_buffers(texts)
        index = CharacterIndex(data)
        drawn = np.array([draws(i, seed) for i in part["doc_id"].to_pylist()]).reshape(-1, 4)
        units, low, high = cut_positions(data, at, drawn, unit == "line", index)
        plain = (at[1:] == at[:-1]) | (drawn[:, 2] % 100 >= percent)
        for marker in (PREFIX, SUFFIX, MIDDLE):
            plain |= pc.match_substring(texts, marker).to_numpy(zero_copy_only=False)
        form = np.where(plain, PLAIN, np.where(drawn[:, 3] % 100 < spm_percent, SPM, PSM))
        whole, out = data.tobytes(), []
        for kind, a, b, c, d in zip(form.tolist(), at[:-1].tolist(), low.tolist(), high.tolist(), at[1:].tolist(), strict=True):
            prefix, middle, suffix = whole[a:b], whole[b:c], whole[c:d]
            if kind == PLAIN:
                out.append(whole[a:d])
            elif kind == PSM:
                out.append(b"".join([PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle]))
            else:
                out.append(b"".join([SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle]))
        from_start, from_low, from_high = (index.characters(x) for x in (at[:-1], low, high))
        columns = [
            part["doc_id"], pa.array(units, pa.int64()), pa.array(form.tolist(), pa.string()),
            pa.array(from_low - from_start, pa.int64(), mask=plain), pa.array(from_high - from_low, pa.int64(), mask=plain),
            pa.array(out, pa.binary()).cast(pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"]):
                yield change(batch.slice(begin, end - begin))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def original_text(output: Column, form: Column) -> Column:
    """The document's text, put together again from a training text and its form."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    text = F.when(form == PSM, F.concat(part[1], part[3], part[2]))
    return text.when(form == SPM, F.concat(part[2], part[3], part[1])).otherwise(output)


def reordered_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as fill-in-the-middle text cut between lines, with digests of it and of the text read back."""
    rows = fill_in_middle(read_table(spark, sf_dir, "documents"))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
