"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, source)``: ``docs`` is what the stage
before it kept, ``source`` the folder with the other tables. All but the last
return documents with the columns they came with. ``run`` stores each stage's
result and reads it again, so a lost executor costs no earlier stage.

Different texts may share an id, as in merged sources, so documents are dropped
by their id and a hash of their text. Documents without an id cannot be referred
to: these stages keep them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.decontamination import MIN_PASSAGE_WORDS, find_passages
from scoreline.llm.near_duplicates import near_duplicate_groups
from scoreline.llm.personal_data import sanitise
from scoreline.llm.sequence_packing import VOCABULARY, pack_texts
from scoreline.llm.text_arrays import read_documents
from scoreline.llm.toxicity import THRESHOLD, learn_toxicity, toxicity_of
from scoreline.session import checkpoint_dir, scratch_path

#: Up to so many ids to drop are sent to all tasks; more are joined by shuffle.
MAX_BROADCAST_IDS = 2_000_000


#: Column that tells documents apart while a stage drops some.
KEY = "_document"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the id and text hash of each document in column ``KEY``; null without an id."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    return docs.withColumn(KEY, F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", text_hash.alias("text_hash"))))


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``KEY`` is in column ``doc_id`` of ``keys``."""
    checkpoint_dir(docs.sparkSession)
    keys = keys.select(F.col("doc_id").alias(KEY)).distinct().checkpoint()
    return docs.join(F.broadcast(keys) if keys.count() <= MAX_BROADCAST_IDS else keys, KEY, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop the documents that score as toxic."""
    model = learn_toxicity(docs, spark.read.parquet(f"{source.rstrip('/')}/labels.parquet"))
    return docs.where(toxicity_of(F.col("text"), model)["score"] < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates, and one row of repeated ones."""
    rows = keyed(docs)
    groups = near_duplicate_groups(rows, doc_id=KEY)
    kept = without(rows, groups.where("doc_id <> component_id"))
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    again = kept.join(repeated.withColumnRenamed("doc_id", KEY), KEY, "left_semi").dropDuplicates([KEY]).select(*kept.columns)
    return without(kept, repeated).union(again).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage; phrases of a few words also occur by chance and do not count."""
    rows = keyed(docs)
    found = find_passages(rows, spark.read.parquet(f"{source.rstrip('/')}/benchmark.parquet"), doc_id=KEY)
    return without(rows, found.where(F.col("passage_words") >= MIN_PASSAGE_WORDS)).select(*docs.columns)


def take_out_personal_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace personal data in all documents."""
    return sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences; the vocabulary is in ``$TOKENIZER_DIR``."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", take_out_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the ``documents`` table in the folder ``source``."""
    docs = read_documents(spark, source)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
