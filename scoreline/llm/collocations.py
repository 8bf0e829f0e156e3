"""Collocations: two or three words that stand together more often than their parts would suggest.

Phrases are counted as a weighted de Bruijn graph. Its nodes are pairs of words,
and each window of three words is an edge from its first pair to its last,
weighted with its count. A piece of text ends in two shorter windows, of two
words and of one. So only the longest phrases are counted, and the others follow:
every occurrence of a pair goes on to a third word or ends its piece, which makes
its count the flow out of its node plus a correction for ends. Single words
follow from pairs in the same way.

1. Tasks count the windows of their texts. The counts are dealt into ranges of
   the alphabet and sorted, so a node's edges stand together and each task adds
   them up on its way. Only the phrases at the ends of a range go on in another.
2. Chains of edges without a branch, as repeated passages give, are compacted
   into paths. A pair inside a path never occurs outside the longer phrase.
3. Phrases are scored by the counts of their parts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.llm.grouping import connected_components, salted_join
from scoreline.llm.sorted_runs import RunTotals
from scoreline.llm.text_arrays import blocks, read_documents, text_bytes
from scoreline.session import scratch_path

LONGEST = 3
MIN_COUNT = 10
TOP = 2000
#: A phrase is left out if a longer one holds at least this share, in percent, of its occurrences.
COVERED_PERCENT = 50
SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"

BLOCK_BYTES = 8 << 20
#: Ranges are cut by about so many documents, and so many of their windows for each range.
#: The sample only balances the tasks; counts cover all texts.
SAMPLE_DOCUMENTS = 4000
SAMPLE_WINDOWS = 50

_LOWER = bytes(range(256)).translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))
_SPACE, _END = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _SPACE
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _END


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in lower case (A-Z), each with a space after it, and the number of the piece that holds each."""
    data, offsets = text_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_LOWER), np.uint8)
    kind = _KIND[data]
    inside = kind == 0
    begins, firsts = inside.copy(), offsets[:-1][offsets[:-1] < len(data)]
    begins[1:] &= ~inside[:-1]
    begins[firsts] = inside[firsts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    ends[lasts] = inside[lasts]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    piece = np.cumsum(kind == _END, dtype=np.int32)[starts] + np.searchsorted(offsets, starts, "right")
    bounds = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[inside]))
    return words, piece


def count_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Distinct windows of up to three words, sorted, and their counts.

    A window starts at every word and is cut off where the piece ends. It is
    written with a space after each word, which keeps phrases with the same
    beginning together in the order of text.
    """
    words, piece = words_of(texts)
    if not len(words):
        return pa.array([], pa.string()), np.empty(0, np.int64)
    coded = words.dictionary_encode()
    spaced = pc.binary_join_element_wise(coded.dictionary, "", " ")
    order = pc.sort_indices(spaced).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(1, len(order) + 1)
    spaced = pa.concat_arrays([pa.array([""]), spaced.take(pa.array(order))])  # 0 stands for no word

    first = rank[coded.indices.to_numpy()]
    second = np.append(np.where(piece[1:] == piece[:-1], first[1:], 0), 0)
    third = np.where(second > 0, np.append(second[1:], 0), 0)
    pairs, pair = np.unique(first << 32 | second, return_inverse=True)
    windows, counts = np.unique(pair << 32 | third, return_counts=True)
    start = pairs[windows >> 32]
    parts = [start >> 32, start & 0xFFFFFFFF, windows & 0xFFFFFFFF]
    return pc.binary_join_element_wise(*[spaced.take(pa.array(part)) for part in parts], ""), counts


class Ranges:
    """Cuts of the sorted (language, phrase) rows into ranges of about equal size."""

    def __init__(self, cuts: list[tuple[str, str]]):
        self.cuts = cuts

    def number(self, language: str, phrases: pa.Array) -> np.ndarray:
        """The range of each of the sorted ``phrases``."""
        first = bisect_left(self.cuts, (language, ""))
        at = []
        for cut in self.cuts[first:]:
            if cut[0] != language:
                break
            at.append(bisect_left(phrases, cut[1], key=lambda phrase: phrase.as_py()))
        return first + np.searchsorted(at, np.arange(len(phrases)), "right")


def windows_of(texts: DataFrame, ranges: Ranges) -> DataFrame:
    """``lang, phrase, n, range``: windows of ``texts`` (``lang, text``), counted within blocks of text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), language)).column("text")
                for _, block in blocks(own, BLOCK_BYTES):
                    phrases, counts = count_windows(block)
                    columns = [pa.repeat(language, len(counts)), phrases, pa.array(counts, pa.int64())]
                    number = ranges.number(language, phrases).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(number)], ["lang", "phrase", "n", "range"])

    return texts.mapInArrow(count, "lang string, phrase string, n bigint, range int")


def even_ranges(texts: DataFrame, n: int) -> Ranges:
    """``n`` ranges of similar size, from a sample of the texts."""
    sample = texts.sample(min(1.0, SAMPLE_DOCUMENTS / max(1, texts.count())), seed=1)
    rows = windows_of(sample, Ranges([])).select("lang", "phrase").orderBy(F.xxhash64("lang", "phrase")).limit(SAMPLE_WINDOWS * n)
    found = sorted((row["lang"], row["phrase"]) for row in rows.collect())
    return Ranges(sorted({found[len(found) * i // n] for i in range(1, n)}) if found else [])


def _columns_of_words(phrases: pa.Array) -> list[pa.Array]:
    """The first, second and third word of each phrase; empty where it has fewer."""
    parts = pc.split_pattern(phrases, " ")
    words, bounds = parts.flatten(), parts.offsets.to_numpy()
    bounds = bounds - bounds[0]
    columns = []
    for i in range(LONGEST):
        at = np.minimum(bounds[:-1] + i, bounds[1:] - 1)  # the last part is the empty one after the last space
        columns.append(words.take(pa.array(at)))
    return columns


def count_phrases(texts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, words, phrase, n``: phrases of up to three words found at least ``min_count`` times.

    ``texts`` has ``lang`` and ``text``, without nulls. The phrase of no words counts all words of its language.
    """
    n_ranges = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    windows = windows_of(texts, even_ranges(texts, n_ranges))
    ordered = windows.repartitionById(n_ranges, "range").sortWithinPartitions("lang", "phrase")

    def flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = [RunTotals(keys=size + 1, least=min_count) for size in range(LONGEST + 1)]

        def found(size, columns, totals):
            phrases = pc.binary_join_element_wise(*columns[1:], " ") if size else pa.repeat("", len(totals))
            rows = pa.RecordBatch.from_arrays(
                [columns[0], pa.repeat(pa.scalar(size, pa.int32()), len(totals)), phrases, pa.array(totals, pa.int64())],
                ["lang", "words", "phrase", "n"],
            )
            return rows.filter(pc.not_equal(columns[-1], "")) if size else rows

        for batch in batches:
            columns, counts = [batch.column("lang"), *_columns_of_words(batch.column("phrase"))], batch.column("n").to_numpy()
            for size, level in enumerate(levels):
                yield found(size, *level.feed(columns[: size + 1], counts))
        for size, level in enumerate(levels):
            if last := level.end():
                yield found(size, *last)

    sums = ordered.select("lang", "phrase", "n").mapInArrow(flows, "lang string, words int, phrase string, n bigint")
    return sums.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("words") == 0))


def _part(first: int | Column, size: int | Column) -> Column:
    """``size`` words of ``phrase``, from word ``first`` on (from 1)."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def compact_paths(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, path, path_words`` for every phrase of three words.

    Phrases are in one path if each goes on to the next one and neither ever
    stands without the other. ``path`` is the least of them, and ``path_words`` the
    length of the whole passage.
    """
    edges = phrases.where(F.col("words") == LONGEST).select("lang", "phrase", "n")
    nodes = phrases.where(F.col("words") == LONGEST - 1).select("lang", F.col("phrase").alias("node"), F.col("n").alias("flow"))

    def whole_flow(node: Column, name: str) -> DataFrame:
        """Edges that carry all of a node's occurrences."""
        near = salted_join(edges.withColumn("node", node), nodes, ["lang", "node"])
        return near.where(F.col("n") == F.col("flow")).select("lang", "node", F.struct("lang", "phrase").alias(name))

    into, out = whole_flow(_part(2, LONGEST - 1), "a"), whole_flow(_part(1, LONGEST - 1), "b")
    roots = connected_components(into.join(out, ["lang", "node"]).select("a", "b"))
    sizes = roots.groupBy("root").agg((F.count(F.lit(1)) + LONGEST - 1).alias("path_words"))
    paths = salted_join(roots, sizes, ["root"]).select("node.lang", "node.phrase", F.col("root.phrase").alias("path"), "path_words")
    alone = edges.join(paths, ["lang", "phrase"], "left_anti").select("lang", "phrase", F.col("phrase").alias("path"), F.lit(LONGEST))
    return paths.union(alone)


def collocations(
    docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The ``top`` collocations of each language, best first.

    Columns: ``lang, rank, phrase, a, l, r, n, score, path_words``. ``a`` counts the phrase, ``l``
    and ``r`` its two parts and ``n`` all words of the language. The score is ``a * a / (l * r)`` in
    millionths, for the cut that gives the least. A pair of words is left out if a phrase of three
    holds half of its occurrences. ``path_words`` is the length of the longest passage around the
    phrase that never varies. Null texts are empty; a null language is ``und``. Repeated rows count
    each time. An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    path = scratch_path(spark, "phrases")
    count_phrases(texts, min_count).write.parquet(path)
    phrases = spark.read.parquet(path)
    paths = compact_paths(phrases)

    parts = phrases.where("words between 1 and 2").select("lang", F.col("phrase").alias("part"), F.col("n").alias("count"))
    several = phrases.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "*", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, LONGEST).alias("right")
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = salted_join(cuts, parts.withColumnsRenamed({"part": side, "count": count}), ["lang", side])
    # decimals hold the products exactly; counts up to 10**14 fit
    score = F.expr(f"{SCALE} * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = cuts.groupBy("lang", "words", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))

    pairs = several.where(F.col("words") == LONGEST).select(
        "lang", F.explode(F.array(_part(1, LONGEST - 1), _part(2, LONGEST - 1))).alias("phrase"), F.col("a").alias("longer")
    )
    covered = pairs.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    apart = scored.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("words") == LONGEST) | (100 * F.col("longer") < COVERED_PERCENT * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = phrases.where("words = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").join(paths, ["lang", "phrase"], "left").select(
        "lang",
        F.col("rank").cast("long").alias("rank"),
        "phrase",
        "a",
        "best.l",
        "best.r",
        "n",
        "best.score",
        F.coalesce("path_words", "words").cast("long").alias("path_words"),
    )


def document_collocations(spark: SparkSession, source: str) -> DataFrame:
    """Collocations of every language in the ``documents`` table."""
    return collocations(read_documents(spark, source))
