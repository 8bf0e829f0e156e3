"""Near-duplicate texts: SimHash fingerprints linked by covering hashing.

A text's 64-bit fingerprint has a bit set where over half of its word
shingles' hashes have it. Texts are linked where fingerprints differ in at most
``max_bits`` places, and a group is everything linked, directly or through others.

**Covering tables.** Every bit position gets a non-zero code of
``max_bits + 1`` bits. Table ``v``, for each non-zero ``v`` of as many bits,
keeps the positions whose code has an odd number of bits in common with ``v``
and drops the others. The codes of up to ``max_bits`` differing positions leave
some ``v`` that has an even number in common with each of them, so in that table
the two fingerprints agree in full: no pair within the radius is missed.

**Links without pairs.** Fingerprints that agree in a table can differ in its
dropped positions only. Two of them are within two bits exactly if turning one
such bit, or none, in each can make them equal. So each fingerprint in company
names these few values, and all that name the same value are linked to the
least of them: a row for each name, never one for each pair, however many
fingerprints meet in a table. For other radii, one of the two may turn half of
the bits, rounded down, and the other the rest.

Copies of a text share one fingerprint and join the search as one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.grouping import connected_components, salted_join
from scoreline.llm.text_arrays import blocks, read_documents, text_bytes
from scoreline.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Shingle hashes whose bits are counted at once.
COUNTED_AT_ONCE = 1 << 15


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text in lower case (A-Z only); 0 if it has no word."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words])
    line = b" ".join(words)
    last = ends[min(shingle_words, len(words)) - 1 :] - 1
    first = np.concatenate([[0], ends])[: len(last)]
    hashes = np.fromiter(
        (xxh64_intdigest(line[a:b], SEED) for a, b in zip(first.tolist(), last.tolist(), strict=True)), "<u8", len(last)
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        bits = np.unpackbits(hashes[at : at + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of every text as a signed long; 0 for null, empty and wordless texts."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        found = []
        for _, block in blocks(texts):
            data, offsets = text_bytes(block)
            raw = data.tobytes()
            found += [fingerprint_of(raw[a:b], shingle_words) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return simhash(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def covering_masks(max_bits: int) -> list[int]:
    """Positions kept by each table, as 64-bit masks."""
    size = 1 << (max_bits + 1)
    codes = [position % (size - 1) + 1 for position in range(64)]
    return [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in range(1, size)]


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between the distinct values of the long column ``f``.

    Linked values are at most ``max_bits`` apart, and any two that are so close
    are linked to each other or to the same third value.
    """
    near = max_bits // 2
    masks, turns = [], []
    for mask in covering_masks(max_bits):
        dropped = [1 << i for i in range(64) if not mask >> i & 1]
        ways = [(sum(bits), n <= near) for n in range(max_bits - near + 1) for bits in combinations(dropped, n)]
        masks.append(F.lit(_signed(mask)))
        turns.append(F.array(*[F.struct(F.lit(_signed(turn)).alias("turn"), F.lit(few).alias("few")) for turn, few in ways]))
    kept = fingerprints.select("f", F.posexplode(F.array(*masks)).alias("table", "mask")).select(
        "f", "table", F.col("f").bitwiseAND(F.col("mask")).alias("kept")
    )
    company = (
        kept.groupBy("table", "kept").agg(F.min("f").alias("least"), F.max("f").alias("most")).where("least < most")
    ).select("table", "kept")
    names = (
        salted_join(kept, company, ["table", "kept"], "left_semi")
        .select("f", F.inline(F.element_at(F.array(*turns), F.col("table") + 1)))
        .select("f", F.col("f").bitwiseXOR(F.col("turn")).alias("name"), "few")
        .groupBy("name", "f")
        .agg(F.max("few").alias("few"))
    )
    # At most a few dozen fingerprints can name one value, so the set is small.
    named = names.groupBy("name").agg(
        F.min(F.when(F.col("few"), F.col("f"))).alias("a"), F.collect_set("f").alias("all")
    )
    return named.where("a is not null and size(all) > 1").select("a", F.explode("all").alias("b")).where("a <> b").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every text.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the least id
    of the text's group, its own if it has no near duplicate. Texts without a
    word share fingerprint zero and are linked like any others.
    """
    checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("f")).checkpoint()
    owners = marked.groupBy("f").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    roots = connected_components(link_fingerprints(owners.select("f"), max_bits)).select(F.col("node").alias("f"), "root")
    linked = owners.join(roots, "f")
    firsts = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    components = (
        salted_join(linked.select("f", "root"), firsts, ["root"])
        .select("f", "component_id")
        .union(owners.where("copies > 1").join(roots, "f", "left_anti").select("f", "first"))
    )
    return salted_join(marked, components, ["f"], "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def document_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_documents(spark, source))
