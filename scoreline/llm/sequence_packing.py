"""Packing of tokenised texts into training sequences of one fixed length.

A text's token ids, and an end mark after them, form one or more pieces: only
texts longer than a sequence are cut. How pieces combine is solved on the
histogram of piece lengths, which has at most one entry per length whatever
the size of the corpus:

1. The configuration linear program asks for the fewest sequences such that
   the chosen combinations of lengths ("patterns") cover every piece. It is
   solved by multiplicative weights: each length has a weight, a knapsack
   dynamic program over the sequence length finds the patterns of the greatest
   weight, and lengths that these cover lose weight before the next round.
2. The solution is rounded down to whole sequences, the program is solved again
   for the pieces left over, and the last few go best-fit into sequences.

Pieces are then numbered within their length, in parallel, and the number of a
piece tells its sequence and its place there. Nothing but the histogram and
the patterns passes through the driver.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from scoreline.llm.text_arrays import blocks, read_documents, text_bytes
from scoreline.session import scratch_path

SEQUENCE_LENGTH = 2048
VOCABULARY = "word_bpe_49k.json"
END_ID = 0

#: Above 1, long pieces weigh a little more than short ones that fill the same room,
#: so that short pieces stay for the gaps at the end.
LONG_FIRST = 1.03

#: A task remembers the ids of so many words used last, and as many used before them;
#: together about 50 MB. Words longer than so many bytes are not remembered.
REMEMBERED_WORDS = 150_000
REMEMBERED_BYTES = 40

#: ASCII marks that are tokenised apart from the letters before them: all but the apostrophe.
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

#: Byte-level vocabularies write each byte as a letter: visible Latin-1 characters
#: stand for themselves, the other bytes for the letters from U+0100 on, in order.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


class WordEncoder(dict):
    """Token ids of texts, encoding each frequent word only once: a word's ids are looked up, or made if missing.

    For byte-level vocabularies whose pre-tokeniser drops white space and parts
    letters from punctuation, so a text's ids are those of its words one after
    the other. Only A-Z is lower-cased beforehand, which such a vocabulary does anyway.
    Special tokens that a text spells out keep their own ids, wherever they stand.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.normalise = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.tokenize = tokenizer.model.tokenize
        special = {token.content.encode(): array("I", [i]).tobytes() for i, token in tokenizer.get_added_tokens_decoder().items()}
        self.special = special
        self.older: dict[bytes, bytes] = {}
        self.split_special = re.compile(b"(" + b"|".join(map(re.escape, special)) + b")").split if special else lambda text: [text]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        ids_of = self.__getitem__
        result = []
        for text in texts:
            if len(self) > REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            parts = self.split_special(text)
            ids = [ids for part in parts[::2] for ids in (b"".join(map(ids_of, part.lower().split())), b"")]
            ids[1::2] = [*(self.special[token] for token in parts[1::2]), b""]
            result.append(b"".join(ids))
        return result

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(MARKS)
        if letters and len(letters) < len(word) and letters.decode().isalpha():
            return self[letters] + self[word[len(letters) :]]  # remembered apart, as many words have marks after them
        ids = self.older.get(word) or self.encode_word(word)
        if len(word) <= REMEMBERED_BYTES:
            self[word] = ids
        return ids

    def encode_word(self, data: bytes) -> bytes:
        """Ids of one word."""
        if data.isalpha():  # for bytes, ASCII letters only
            pieces = [data.decode()]
        else:
            text = data.decode()
            if text.isalpha() and text.islower() and is_normalized("NFC", text):
                pieces = [data.decode("latin-1").translate(BYTE_LETTERS)]
            else:
                pieces = [piece for piece, _ in self.split(self.normalise(text))]
        return array("I", [token.id for piece in pieces for token in self.tokenize(piece)]).tobytes()


def token_pieces(
    docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of every text: ``doc_id, piece, start, length, ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, as ``numpy.frombuffer``
    reads them with type ``<u4``: Spark moves bytes for far less than arrays of numbers.
    ``vocabulary`` is the path of a word-level ``tokenizers`` file, present on
    every executor. A null or empty text is one piece that holds only the end mark.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = StructType([texts.schema["doc_id"]]).add("piece", IntegerType())

    def cut(batches):
        encoder = WordEncoder(vocabulary)  # one for each task, so that a reused worker keeps no words
        for batch in batches:
            for first, block in blocks(batch.column(1)):
                data, offsets = text_bytes(block)
                raw = data.tobytes()
                encoded = encoder.encode([raw[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
                end = END_ID.to_bytes(4, "little")
                sizes = [len(ids) // 4 + 1 for ids in encoded]
                owner, starts, lengths = [], [], []
                for i, size in enumerate(sizes, first):
                    for start in range(0, size, length):
                        owner.append(i)
                        starts.append(start)
                        lengths.append(min(length, size - start))
                ids = pa.py_buffer(b"".join(part for ids in encoded for part in (ids, end)))
                bounds = pa.py_buffer(np.cumsum([0, *lengths]).astype(np.int32) * np.int32(len(end)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(owner, pa.int64())),
                        pa.array(np.asarray(starts, np.int64) // length, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.Array.from_buffers(pa.binary(), len(lengths), [None, bounds, ids]),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    schema = schema.add("start", LongType()).add("length", LongType()).add("ids", BinaryType())
    return texts.mapInArrow(cut, schema)


Pattern = tuple[tuple[int, int], ...]  # (length, pieces of it) in one sequence


def _best_fillings(values: np.ndarray) -> tuple[np.ndarray, float]:
    """For each room, the length to put in first for the greatest total value; that value for a whole sequence.

    ``values[l]`` is the value of a piece of length ``l``; lengths may repeat.
    """
    best, choice = np.zeros(len(values)), np.zeros(len(values), np.int64)
    for room in range(1, len(values)):
        totals = values[1 : room + 1] + best[room - 1 :: -1]
        at = int(totals.argmax())
        best[room], choice[room] = totals[at], at + 1
    return choice, float(best[-1])


def fewest_possible(demand: np.ndarray, weights: np.ndarray) -> int:
    """No plan for ``demand`` has fewer sequences: all pieces' weight over the greatest weight that one sequence holds."""
    _, most = _best_fillings(weights)
    return int(np.ceil(demand @ weights / most - 1e-6)) if most else 0


def _solve(demand: np.ndarray, rounds: int, rate: float) -> dict[Pattern, float]:
    """A fractional solution of the configuration program: sequences of each pattern."""
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    covered = np.zeros(capacity + 1)  # share of the demand of each length
    solution: dict[Pattern, float] = Counter()
    for share in np.arange(1, rounds + 1) / rounds:
        lag = np.exp(rate * (share - covered)) * (np.arange(capacity + 1) / capacity) ** LONG_FIRST
        weights = np.where(demand > 0, lag, 0.0)
        choice, _ = _best_fillings(weights)
        for length in lengths[::-1]:
            if covered[length] >= share:
                continue
            pattern, room = Counter({int(length): 1}), capacity - int(length)
            while room > 0 and weights[choice[room]] > 0:
                pattern[int(choice[room])] += 1
                room -= int(choice[room])
            amount = (share - covered[length]) * min(demand[other] / n for other, n in pattern.items())
            solution[tuple(sorted(pattern.items()))] += amount
            for other, n in pattern.items():
                covered[other] += amount * n / demand[other]
    return solution


def _best_fit(demand: np.ndarray) -> list[tuple[int, Pattern]]:
    """Longest pieces first, each into the fullest sequence that has room; equal pieces at once."""
    capacity = len(demand) - 1
    by_room: dict[int, list[tuple[int, Pattern]]] = {}
    has_room = np.zeros(capacity + 1, bool)
    for length in np.flatnonzero(demand)[::-1].tolist():
        left = int(demand[length])
        while left:
            room = length + int(has_room[length:].argmax())
            if has_room[room]:
                sequences, pattern = by_room[room].pop()
                has_room[room] = bool(by_room[room])
            else:
                room, sequences, pattern = capacity, left, ()
            each = min(left, room // length)
            used = min(sequences, left // each)
            if sequences > used and pattern:
                by_room[room].append((sequences - used, pattern))
                has_room[room] = True
            left -= used * each
            by_room.setdefault(room - each * length, []).append((used, (*pattern, (length, each))))
            has_room[room - each * length] = True
    return [group for groups in by_room.values() for group in groups]


def plan_sequences(
    demand: np.ndarray, passes: int = 5, rounds: int = 8, rate: float = 3.0
) -> list[tuple[int, Pattern]]:
    """Patterns and how many sequences of each hold ``demand[l]`` pieces of every length ``l``.

    ``len(demand) - 1`` is the length of a sequence. After each pass the pieces
    left over can be finished best-fit; the pass with the fewest sequences wins,
    or best-fit alone where no pass improves on it.
    """
    left = demand.astype(np.int64)
    whole: list[tuple[int, Pattern]] = []
    best = _best_fit(left)
    fewest = sum(sequences for sequences, _ in best)
    for _ in range(passes):
        if not left.any():
            break
        for pattern, amount in _solve(left, rounds, rate).items():
            if sum(length * n for length, n in pattern) < len(demand) - 1:
                continue  # only full sequences are settled; best-fit may find a better use for the rest
            sequences = min([int(amount), *(int(left[length]) // n for length, n in pattern)])
            if sequences:
                whole.append((sequences, pattern))
                for length, n in pattern:
                    left[length] -= sequences * n
        plan = whole + _best_fit(left)
        total = sum(sequences for sequences, _ in plan)
        if total < fewest:
            best, fewest = plan, total
    return best


def place_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id, piece, length`` and more).

    Each sequence holds at most ``length`` tokens, without gaps from offset 0.
    ``pieces`` is read twice, so it should be a stored or checkpointed table.
    """
    spark = pieces.sparkSession
    demand = np.zeros(length + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row per length at most
        demand[row["length"]] = row["count"]

    runs, sequences = [], 0
    for n, pattern in plan_sequences(demand):
        offset = 0
        for size, each in pattern:
            runs.append((size, n * each, each, sequences, offset))
            offset += size * each
        sequences += n
    run = np.array(sorted(runs), np.int64).reshape(-1, 5)
    sizes, held = run[:, 0], np.cumsum(run[:, 1])
    first = held - run[:, 1]  # pieces in earlier runs, of any length
    shorter = np.concatenate([[0], np.cumsum(demand)])[:-1]  # pieces of smaller lengths

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        size = lengths.to_numpy(zero_copy_only=False)
        number = numbers.to_numpy(zero_copy_only=False) + shorter[size]
        at = np.searchsorted(first, number, "right") - 1
        number = number - first[at]
        each = run[at, 2]
        sequence = run[at, 3] + number // each
        offset = run[at, 4] + number % each * sizes[at]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    # Pieces are numbered within their length in many salted groups, so a length that
    # a third of all pieces share does not meet in one task.
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    group = Window.partitionBy("length", "_salt")
    before = (
        salted.groupBy("length", "_salt")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            "length",
            "_salt",
            (F.sum("_n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("_n")).alias("_before"),
        )
    )
    numbered = salted.withColumn("_number", F.row_number().over(group.orderBy("doc_id", "piece")) - 1)
    return (
        numbered.join(before, ["length", "_salt"])
        .withColumn("_place", place("length", F.col("_number") + F.col("_before")))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )


def pack_texts(
    docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenise every text and pack the pieces: one row per piece.

    Columns: ``doc_id, piece, start, length, ids, sequence_id, offset``. A sequence's
    tokens are the ``ids`` of its pieces in the order of ``offset``.
    A null or empty text takes one token, its end mark. Repeated rows are
    packed once each. An empty table gives no rows.
    """
    path = scratch_path(docs.sparkSession, "pieces")
    token_pieces(docs, vocabulary, length, doc_id, text).write.parquet(path)
    return place_pieces(docs.sparkSession.read.parquet(path), length)


def pack_documents(spark: SparkSession, source: str, vocabulary: str | None = None) -> DataFrame:
    """Pack the ``documents`` table, with a checksum in place of each piece's ids.

    ``vocabulary`` defaults to the word-level one in ``$TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    packed = pack_texts(read_documents(spark, source), vocabulary)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
