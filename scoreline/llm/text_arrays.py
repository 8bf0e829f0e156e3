"""Texts and their words as numpy arrays, for vectorised work inside Spark tasks.

Words are maximal runs of bytes other than ASCII white space (tab to carriage
return, and the space). A word is represented by a 64-bit hash of its bytes.
Hashes of words and of their beginnings come from one running sum over the
text, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

WHITE_SPACE = bytes([*range(0x09, 0x0E), 0x20])

#: Texts are handled in blocks of about so many bytes, which bounds the memory of a task.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """The ``documents`` table in the folder ``source``."""
    return spark.read.parquet(f"{source.rstrip('/')}/documents.parquet")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, end to end, and each text's start (with the final end)."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(index of the first text, texts): slices of about ``block_bytes``, or a single longer text."""
    _, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = max(last, first + 1)
        yield first, texts.slice(first, last - first)
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd base and of its inverse, modulo 2**64; kept between calls while small."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        tables = {}
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, _MASK + 1))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables[name] = np.cumprod(steps, dtype=np.uint64)
        if size > 8 * BLOCK_BYTES:
            return tables["up"], tables["down"]
        _powers.update(tables)
    return _powers["up"], _powers["down"]


class Words(NamedTuple):
    """Words of a block of texts."""

    hashes: np.ndarray  # uint64, one per word
    bounds: np.ndarray  # the first word of each text, then the number of words
    starts: np.ndarray  # byte positions in the block
    ends: np.ndarray
    sums: np.ndarray  # running sums, from which ``beginnings`` are hashed

    def beginnings(self, length: int) -> np.ndarray:
        """Hashes of the first ``length`` bytes of each word (of all of a shorter one)."""
        return _span_hashes(self.sums, self.starts, np.minimum(self.starts + length, self.ends))


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _, down = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True) -> Words:
    """Words of each text; with ``lower``, the letters A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(~inside)
    # a word ends at the next separator, or where its text ends
    nearest = np.append(stops, len(data))[np.searchsorted(stops, starts)]
    text_ends = offsets[np.searchsorted(offsets, starts, "right")] if len(starts) else starts
    ends = np.minimum(nearest, text_ends)
    codes = _BYTE_CODES
    if lower:
        codes = codes.copy()
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    up, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return Words(_span_hashes(sums, starts, ends), np.searchsorted(starts, offsets), starts, ends, sums)
