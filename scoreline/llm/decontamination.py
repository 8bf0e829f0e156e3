"""Texts that contain benchmark passages, whole or slightly edited.

**Embedding.** A random walk reads a sequence of words and writes one word per
step; a random bit of the word and the step decides whether it moves on. Two
sequences at a small edit distance soon fall into step again after an edit, so
what they write differs in few places: edit distance becomes Hamming distance.

**Search.** Keys made of a few sampled places agree with a good chance where the
Hamming distance is small; several samples of several independent walks
find nearly every edited copy. The places sampled span about the length of the
passage sought. Texts are probed from every few words only, and passages are
indexed from each of their words, so whatever the alignment, some probes start
exactly on an indexed one.

**Check.** Every candidate is compared with the passage around it, and counts
only if the exact edit distance in words is small enough.

Passages of a few words are found where they stand unedited. In scripts written
without spaces, each character is a word.

The passages are handled in blocks of bounded size, each of which goes to all
tasks while the texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.grouping import union_all
from scoreline.llm.text_arrays import blocks, mix, read_documents, split_words
from scoreline.llm.toxicity import SEPARATORS

#: Edits allowed, as a share of the passage's words.
MAX_EDITS = 0.2
#: Shorter passages occur by chance with some edits, so only unedited ones are found.
MIN_PASSAGE_WORDS = 8
#: Characters of scripts that put no spaces between words.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
MAX_STRIDE = 8

#: Steps of a walk, by the least number of words from the probe to the passage's end.
SPANS = ((0, 12), (16, 24), (32, 48))
WALKS = 4
SAMPLES = 3  # of each walk, for each span
PLACES = 4  # of each sample

#: Passages searched for at once.
BLOCK_PASSAGES = 20_000


def _samples() -> dict[int, list[tuple[int, int]]]:
    """For each step, the (span, sample) pairs that take the word written there; the same in every process."""
    taken: dict[int, list[tuple[int, int]]] = {}
    random = np.random.default_rng(7)
    for number, (_, span) in enumerate(SPANS):
        width = span // PLACES
        for sample in range(SAMPLES):
            for place in range(PLACES):  # one from each quarter, so that places are apart
                step = place * width + int(random.integers(width))
                taken.setdefault(step, []).append((number, sample))
    return taken


def probe_keys(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys of probes that start at ``starts``: an array of (span, walk * SAMPLES + sample, probe)."""
    taken = _samples()
    padded = np.concatenate([words, np.zeros(SPANS[-1][1] + 1, np.uint64)])
    keys = np.empty((len(SPANS), WALKS * SAMPLES, len(starts)), np.uint64)
    keys[:] = mix(np.arange(1, 1 + keys[:, :, 0].size, dtype=np.uint64)).reshape(len(SPANS), -1, 1) if len(starts) else 0
    for walk in range(WALKS):
        moves = mix(padded + np.uint64((walk + 1) * 0x9E3779B97F4A7C15 % 2**64))
        at = starts.copy()
        for step in range(max(taken) + 1):
            for span, sample in taken.get(step, ()):
                key = keys[span, walk * SAMPLES + sample]
                key *= np.uint64(0xD6E8FEB86659FD93)
                key += padded[at]
            at += ((moves[at] >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
    return keys


def least_edits(passage: dict[int, int], length: int, words: list[int]) -> int:
    """Edit distance from a passage to the closest stretch of ``words``.

    ``passage`` maps each word to its places, as bits. One column of the edit
    table is held in two integers and updated word by word.
    """
    full, last = (1 << length) - 1, 1 << (length - 1)
    up, down, distance, least = full, 0, length, length
    for word in words:
        same = passage.get(word, 0)
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        rise = (down | ~(horizontal | up)) & full
        fall = up & horizontal
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = (fall | ~(vertical | rise)) & full, rise & vertical
        least = min(least, distance)
    return least


@dataclass
class PassageIndex:
    """Probe keys of a block of passages in order, with the passage and the word where each starts."""

    ids: pa.Array
    words: list[list[int]]
    stride: int
    keys: np.ndarray
    passages: np.ndarray
    shifts: np.ndarray
    present: np.ndarray  # whether any key has these first bits

    @classmethod
    def build(cls, ids: pa.Array, texts: pa.Array) -> PassageIndex | None:
        """None if no passage is long enough."""
        words = split_words(texts, SEPARATORS)
        spans = list(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True))
        long_enough = [i for i, (a, b) in enumerate(spans) if b - a >= MIN_PASSAGE_WORDS]
        if not long_enough:
            return None
        stride = min(MAX_STRIDE, min(spans[i][1] - spans[i][0] for i in long_enough) // 2)
        keys, passages, shifts = [], [], []
        for number, i in enumerate(long_enough):
            own = words.hashes[slice(*spans[i])]
            starts = np.arange(max(stride, len(own) - MIN_PASSAGE_WORDS + 1))
            found = probe_keys(own, starts)
            span = np.searchsorted([least for least, _ in SPANS], len(own) - starts, "right") - 1
            keys.append(found[span, :, starts].ravel())
            passages.append(np.full(keys[-1].size, number))
            shifts.append(np.repeat(starts, WALKS * SAMPLES))
        order = np.argsort(np.concatenate(keys), kind="stable")
        ordered = np.concatenate(keys)[order]
        bits = min(24, max(16, int(len(ordered)).bit_length() + 5))
        present = np.zeros(1 << bits, bool)
        present[ordered >> np.uint64(64 - bits)] = True
        lists = [words.hashes[slice(*spans[i])].tolist() for i in long_enough]
        return cls(ids.take(pa.array(long_enough)), lists, stride, ordered, np.concatenate(passages)[order], np.concatenate(shifts)[order], present)

    def candidates(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct rows (text, passage, word where the passage would start)."""
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        number = np.arange(len(words))
        starts = number[(number - bounds[text]) % self.stride == 0]
        keys = probe_keys(words, starts).reshape(len(SPANS) * WALKS * SAMPLES, len(starts))
        bits = np.uint64(64 - (len(self.present).bit_length() - 1))
        found = []
        for row in keys:
            near = np.flatnonzero(self.present[row >> bits])
            first = np.searchsorted(self.keys, row[near])
            count = np.searchsorted(self.keys, row[near], "right") - first
            near, first, count = near[count > 0], first[count > 0], count[count > 0]
            entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            start = np.repeat(starts[near], count)
            found.append(np.stack([text[start], self.passages[entry], start - self.shifts[entry]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def matches(self, texts: pa.Array, max_edits: float) -> Iterator[tuple[int, int, int]]:
        """(text, passage, edits) for every passage that a text contains, with its fewest edits."""
        words = split_words(texts, SEPARATORS)
        best: dict[tuple[int, int], int] = {}
        compared: dict[tuple[int, int], int] = {}
        places: dict[int, dict[int, int]] = {}
        for text, passage, start in self.candidates(words.hashes, words.bounds).tolist():
            own = self.words[passage]
            allowed = int(max_edits * len(own))
            pair = text, passage
            # a comparison reaches so far around its start that starts close by need no other
            if best.get(pair) == 0 or start - compared.get(pair, -len(words.hashes) - len(own)) <= allowed:
                continue
            compared[pair] = start
            if passage not in places:
                places[passage] = {}
                for i, word in enumerate(own):
                    places[passage][word] = places[passage].get(word, 0) | 1 << i
            low = max(int(words.bounds[text]), start - allowed)
            high = min(int(words.bounds[text + 1]), start + len(own) + 2 * allowed)
            edits = least_edits(places[passage], len(own), words.hashes[low:high].tolist())
            if edits <= allowed:
                best[pair] = min(edits, best.get(pair, edits))
        for (text, passage), edits in best.items():
            yield text, passage, edits


@dataclass
class ShortPassages:
    """Passages of fewer than ``MIN_PASSAGE_WORDS`` words, by their number of words."""

    ids: pa.Array
    words: list[list[int]]
    keys: dict[int, np.ndarray]  # in order, without repeats
    passages: dict[int, list[int]]  # those with a key

    @staticmethod
    def run_keys(words: np.ndarray, length: int) -> np.ndarray:
        """A key for each run of ``length`` words."""
        keys = np.zeros(max(0, len(words) - length + 1), np.uint64)
        for shift in range(length):
            keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + words[shift : shift + len(keys)])
        return keys

    @classmethod
    def build(cls, ids: pa.Array, texts: pa.Array) -> ShortPassages | None:
        """None if no passage is short."""
        words = split_words(texts, SEPARATORS)
        keys: dict[int, list[int]] = {}
        passages: dict[int, list[int]] = {}
        lists = []
        for i in np.flatnonzero((np.diff(words.bounds) > 0) & (np.diff(words.bounds) < MIN_PASSAGE_WORDS)).tolist():
            own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
            key = int(cls.run_keys(own, len(own))[0])
            keys.setdefault(len(own), []).append(key)
            passages.setdefault(key, []).append(len(lists))
            lists.append((i, own.tolist()))
        if not lists:
            return None
        ordered = {length: np.unique(np.array(found, np.uint64)) for length, found in keys.items()}
        return cls(ids.take(pa.array([i for i, _ in lists])), [own for _, own in lists], ordered, passages)

    def matches(self, texts: pa.Array, max_edits: float) -> Iterator[tuple[int, int, int]]:
        """(text, passage, 0) for every passage that a text contains; ``max_edits`` has no effect."""
        words = split_words(texts, SEPARATORS)
        for length, keys in self.keys.items():
            runs = self.run_keys(words.hashes, length)
            at = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, runs), len(keys) - 1)] == runs)
            text = np.searchsorted(words.bounds, at, "right") - 1
            inside = at + length <= words.bounds[text + 1]
            for number, key in set(zip(text[inside].tolist(), runs[at[inside]].tolist(), strict=True)):
                for passage in self.passages[key]:
                    yield number, passage, 0


def comparable(text: Column) -> Column:
    """The text in lower case, with spaces around characters of scripts that have none between words."""
    return F.regexp_replace(F.lower(text), UNSPACED, " $1 ")


def find_passages(
    docs: DataFrame,
    passages: DataFrame,
    max_edits: float = MAX_EDITS,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    passage: str = "text",
) -> DataFrame:
    """``doc_id, item_id, edits, passage_words`` for every passage that a text contains.

    Letters' case and all ASCII characters but letters and digits are ignored. Passages under
    ``MIN_PASSAGE_WORDS`` words are found without edits only. Null texts and passages match
    nothing, nor do passages without a word. Repeated passages are each reported.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), comparable(F.col(text)).alias("text"))
    wanted = passages.select(F.col(item_id).alias("item_id"), comparable(F.col(passage)).alias("text")).where("text is not null")
    types = dict(docs.dtypes)["doc_id"], dict(wanted.dtypes)["item_id"]
    schema = f"doc_id {types[0]}, item_id {types[1]}, edits int, passage_words int"
    n_blocks = wanted.count() // BLOCK_PASSAGES + 1
    found = []
    for number in range(n_blocks):
        block = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == number).toArrow()
        if not len(block):
            continue
        ids, texts = block["item_id"].combine_chunks(), block["text"].combine_chunks()
        indexes = [index for kind in (PassageIndex, ShortPassages) if (index := kind.build(ids, texts))]
        if indexes:
            found.append(docs.mapInArrow(_finder(indexes, max_edits), schema))
    return union_all(found) if found else docs.sparkSession.createDataFrame([], schema)


def _finder(indexes: list[PassageIndex | ShortPassages], max_edits: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, block in blocks(batch.column("text")):
                for index in indexes:
                    rows = list(index.matches(block, max_edits))
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [
                                ids.take(pa.array([first + text for text, _, _ in rows])),
                                index.ids.take(pa.array([passage for _, passage, _ in rows])),
                                pa.array([edits for _, _, edits in rows], pa.int32()),
                                pa.array([len(index.words[passage]) for _, passage, _ in rows], pa.int32()),
                            ],
                            ["doc_id", "item_id", "edits", "passage_words"],
                        )

    return find


def document_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Passages of the ``benchmark`` table that texts of the ``documents`` table contain."""
    return find_passages(read_documents(spark, source), spark.read.parquet(f"{source.rstrip('/')}/benchmark.parquet"))
