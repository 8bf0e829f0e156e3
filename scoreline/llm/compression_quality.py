"""Quality rules from compression: text that packs too well or too badly is rejected.

Repetitive text compresses to a small share of its size, random or encoded
text hardly at all. What is usual depends on the length, since a compressor
learns as it goes and adds a fixed header, so the limits come in bands. The
rule looks at the whole document and at fixed chunks of it: a long document
of sound prose with a large repetitive or encoded part fails on its chunks.

Two plain counts reject a text before compression does: very few words, and a
large share of words in repeated five-word windows.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.text_arrays import WHITE_SPACE, blocks, read_documents, text_bytes

#: (bytes from which the band holds, least and greatest compressed share of the size).
#: zstandard at level 3 brings prose to 0.40-0.55 of its size from 1 KB on and to 0.55-0.85 below;
#: repeated phrases to under 0.3; random letters and base64 to about 0.75, and never below it.
BANDS = ((0, 0.0, 9.0), (64, 0.40, 1.30), (256, 0.38, 0.90), (1024, 0.33, 0.74), (16384, 0.28, 0.74), (262144, 0.20, 0.74))
LEVEL = 3
CHUNK_BYTES = 4096
#: A text is rejected if more than this share of its bytes lies in chunks that are out of band.
MAX_BAD_CHUNKS = 0.25

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


class TextCounts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def count_text(text: str) -> TextCounts:
    """Counts of one text.

    ``n_dup_lines``: lines with a word that equal an earlier line.
    ``n_repeat_words``: words inside five-word windows that occur twice or more, the first included.
    """
    data = text.encode()
    words = data.split()  # on bytes: ASCII white space only
    seen: set[str] = set()
    dup_lines = 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += bool(line.encode().split())
        else:
            seen.add(line)
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    found = Counter(windows)
    repeated, covered = 0, 0
    if len(found) < len(windows):
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated += i + WINDOW - max(i, covered)
                covered = i + WINDOW
    spaces = sum(text.count(chr(c)) for c in WHITE_SPACE)
    return TextCounts(len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), dup_lines, repeated)


def out_of_band(ratio: float, size: int) -> bool:
    """Whether ``size`` bytes that compress to ``ratio`` of it are outside their band."""
    _, least, most = max(band for band in BANDS if band[0] <= size)
    return not least <= ratio <= most


def compression_report(text: Column) -> Column:
    """A struct for every text: its counts, compressed share, share of bytes in bad chunks and ``in_band``.

    A null or empty text has no words, a compressed share of 0 and is in band.
    """
    columns = [(name, pa.int64()) for name in TextCounts._fields]
    columns += [("compressed_share", pa.float64()), ("bad_chunk_share", pa.float64()), ("in_band", pa.bool_())]

    @F.arrow_udf(
        "struct<" + ",".join(f"{name}:bigint" for name in TextCounts._fields)
        + ",compressed_share:double,bad_chunk_share:double,in_band:boolean>"
    )
    def report(texts: pa.Array) -> pa.Array:
        from zstandard import ZstdCompressor

        compress = ZstdCompressor(level=LEVEL).compress
        rows = []
        for _, block in blocks(texts):
            data, offsets = text_bytes(block)
            raw = data.tobytes()
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                body = raw[a:b]
                share = len(compress(body)) / len(body) if body else 0.0
                chunks = [body[i : i + CHUNK_BYTES] for i in range(0, len(body), CHUNK_BYTES)]  # the last may be shorter
                bad = sum(len(x) for x in chunks if out_of_band(len(compress(x)) / len(x), len(x))) / max(len(body), 1)
                good = bad <= MAX_BAD_CHUNKS and not (body and out_of_band(share, len(body)))
                rows.append((*count_text(body.decode()), share, bad, good))
        return pa.StructArray.from_arrays(
            [pa.array(x, kind) for x, (_, kind) in zip(list(zip(*rows)) or [[]] * len(columns), columns, strict=True)],
            fields=[pa.field(*column) for column in columns],
        )

    return report(text)


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: counts, ``base_failed`` (the plain counts reject it) and ``kept``.

    A null or empty text has no words and so fails the plain counts.
    """
    report = docs.select(F.col(doc_id).alias("doc_id"), compression_report(F.col(text)).alias("r"))
    failed = (F.col("r.n_words") < MIN_WORDS) | (
        100 * F.col("r.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("r.n_words")
    )
    return report.select(
        "doc_id",
        *[F.col(f"r.{name}") for name in TextCounts._fields],
        failed.alias("base_failed"),
        (~failed & F.col("r.in_band")).alias("kept"),
        "r.compressed_share",
        "r.bad_chunk_share",
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Judge every text of the ``documents`` table."""
    return judge_quality(read_documents(spark, source))
