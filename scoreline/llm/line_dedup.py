"""Removal of lines that many documents share, as a bitmap of kept lines for each document.

Menus, notices and other boilerplate stand in many documents as the same line.
Lines are compared without the white space around them and with A-Z in lower case.

1. Each line becomes a row of numbers: a 128-bit hash of the line, one of its
   document, and its position. No text is shuffled.
2. The rows are range-partitioned by line and document and sorted by line,
   document and position. Each task streams over its part and sees every line's
   first occurrence and the number of documents that hold it. A very common
   line spans several parts, whose few partial counts are added up.
3. The occurrences of frequent lines give each document a compressed bitmap with
   a bit for every line: 1 if it stays. ``kept_text`` applies it.

A document is a row with its id and text: exact repeats of a row count as one document.
"""

from __future__ import annotations

import hashlib
import zlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from scoreline.llm.grouping import salted_join
from scoreline.llm.sorted_runs import RunTotals
from scoreline.llm.text_arrays import read_documents
from scoreline.session import scratch_path

MIN_DOCUMENTS = 10
WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

LINE, DOCUMENT = ["_line_a", "_line_b"], ["_document_a", "_document_b"]


def line_key(line: Column) -> Column:
    """What is compared: the line without white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), CAPITALS, CAPITALS.lower())


def hash_128(*columns: Column) -> list[Column]:
    """Two 64-bit hashes with different seeds; together they tell any number of texts apart."""
    return [F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)]


def frequent_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Lines that at least ``min_documents`` documents hold, with the place of their first occurrence as ``first``."""
    ordered = lines.repartitionByRange(*LINE, *DOCUMENT).sortWithinPartitions(*LINE, *DOCUMENT, "position")
    names = [*LINE, *DOCUMENT, "position"]

    def count(batches):
        in_document, of_line = RunTotals(keys=4), RunTotals(keys=2, least=min_documents)

        def found(columns, totals):
            return pa.RecordBatch.from_arrays([*columns, pa.array(totals, pa.int64())], [*names, "documents"])

        for batch in batches:
            occurrences, _ = in_document.feed([batch.column(name) for name in names], np.ones(len(batch), np.int64))
            yield found(*of_line.feed(occurrences, np.ones(len(occurrences[0]), np.int64)))
        if last := in_document.end():
            yield found(*of_line.feed(last[0], np.ones(1, np.int64)))
            yield found(*of_line.end())

    schema = ", ".join([*(f"{name} bigint" for name in (*LINE, *DOCUMENT)), "position int, documents bigint"])
    return (
        ordered.select(*names)
        .mapInArrow(count, schema)
        .groupBy(*LINE)
        .agg(F.sum("documents").alias("documents"), F.min(F.struct(*DOCUMENT, "position")).alias("first"))
        .where(F.col("documents") >= min_documents)
        .select(*LINE, "first")
    )


@F.arrow_udf(BinaryType())
def keep_bitmap(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    """Compressed bits, one for each line and 1 if it is kept; ``dropped`` holds the other lines' positions."""
    bitmaps = []
    for n, positions in zip(n_lines.to_pylist(), dropped, strict=True):
        bits = np.ones(n, bool)
        if positions.is_valid:
            bits[positions.values.to_numpy()] = False
        bitmaps.append(zlib.compress(np.packbits(bits).tobytes()))
    return pa.array(bitmaps, pa.binary())


def read_bitmap(keep: bytes, n_lines: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n_lines).astype(bool)


def shared_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
    with_text: bool = False,
) -> DataFrame:
    """``doc_id, n_lines, n_dropped, keep`` for every document, and its ``text`` if asked for.

    Lines that at least ``min_documents`` documents hold are dropped wherever
    they stand; with ``keep_first``, their first occurrence stays. Lines of white
    space only always stay. A null or empty text is one empty line. Repeated rows
    get the same result each. An empty table gives no rows.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(doc_id).alias("doc_id"), body.alias("text")).select(
        "doc_id", "text", *[x.alias(name) for x, name in zip(hash_128(F.col("doc_id"), F.col("text")), DOCUMENT, strict=True)]
    )
    split = F.split("text", "\n")
    path = scratch_path(spark, "lines")
    (
        texts.select(*DOCUMENT, F.posexplode(F.transform(split, line_key)).alias("position", "line"))
        .where("line <> ''")
        .select(*[x.alias(name) for x, name in zip(hash_128(F.col("line")), LINE, strict=True)], *DOCUMENT, "position")
        .write.parquet(path)
    )
    lines = spark.read.parquet(path)
    dropped = salted_join(lines, frequent_lines(lines, min_documents), LINE)
    if keep_first:
        dropped = dropped.where(F.struct(*DOCUMENT, "position") != F.col("first"))
    dropped = dropped.groupBy(*DOCUMENT).agg(F.collect_set("position").alias("dropped"))
    return (
        texts.withColumn("n_lines", F.size(split))
        .join(dropped, DOCUMENT, "left")
        .select(
            "doc_id",
            F.col("n_lines").cast("long").alias("n_lines"),
            F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
            keep_bitmap("n_lines", "dropped").alias("keep"),
            *(["text"] if with_text else []),
        )
    )


def kept_lines(text: str, keep: bytes) -> str:
    """What is left of a text."""
    lines = text.split("\n")
    return "\n".join(compress(lines, read_bitmap(keep, len(lines)).tolist()))


@F.arrow_udf(StringType())
def kept_text(texts: pa.Array, keep: pa.Array) -> pa.Array:
    """Each text without its dropped lines."""
    return pa.array([kept_lines(text.as_py() or "", bits.as_py()) for text, bits in zip(texts, keep, strict=True)], pa.string())


@F.arrow_udf(StringType())
def kept_sha256(texts: pa.Array, keep: pa.Array) -> pa.Array:
    """SHA-256 of each text without its dropped lines, in hexadecimal digits."""
    pairs = zip(texts, keep, strict=True)
    return pa.array([hashlib.sha256(kept_lines(t.as_py() or "", k.as_py()).encode()).hexdigest() for t, k in pairs], pa.string())


def document_shared_lines(spark: SparkSession, source: str) -> DataFrame:
    """Lines dropped from every text of the ``documents`` table, with a checksum of what stays."""
    found = shared_lines(read_documents(spark, source), with_text=True)
    return found.select("doc_id", "n_lines", "n_dropped", kept_sha256("text", "keep").alias("kept_sha256"), "keep")
