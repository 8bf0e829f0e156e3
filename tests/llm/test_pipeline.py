"""The corpus pipeline over a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_operators import prose, table


def test_each_stage_does_its_part(spark, tmp_path):
    rng = random.Random(1)
    passage = prose(40, 7)
    texts = [prose(rng.randint(60, 300), 100 + i) for i in range(400)]
    toxic = [int(i % 4 == 0) for i in range(400)]
    texts = [t + " vilewretch foulbeast" * 2 if bad else t for t, bad in zip(texts, toxic, strict=True)]
    clean = set(range(400)) - {i for i in range(400) if toxic[i]}
    texts += [texts[1], f"{prose(50, 1)} {passage} {prose(50, 2)}", f"{prose(90, 3)} me@home.example {prose(9, 4)}", None, ""]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, ["x"] * 400, toxic=toxic).select("doc_id", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    table(spark, [passage]).withColumnRenamed("doc_id", "item_id").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, kept = corpus_pipeline.read_documents(spark, str(tmp_path)), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == before
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept["toxicity"] == clean | {400, 401, 402, 403, 404}
    assert kept["near_duplicates"] == kept["toxicity"] - {400, 404}
    assert kept["decontamination"] == kept["near_duplicates"] - {401}
    assert kept["personal_data"] == kept["decontamination"]
    assert "[EMAIL]" in docs.where("doc_id = 402").first().text
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept["personal_data"]


def test_only_copies_and_contaminated_texts_of_a_shared_id_are_dropped(spark, tmp_path):
    passage = prose(40, 7)
    first, second, third, leak = prose(200, 1), prose(200, 2), prose(200, 3), f"{prose(50, 4)} {passage} {prose(50, 5)}"
    rows = [(1, first), (2, first), (2, second), (2, third), (2, third), (2, leak), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table(spark, [passage]).withColumnRenamed("doc_id", "item_id").write.parquet(str(tmp_path / "benchmark.parquet"))
    single = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).checkpoint()
    expected = {(1, first), (2, second), (2, third), (2, leak), (None, first)}
    assert single.count() == 5 and {tuple(r) for r in single.collect()} == expected
    clean = corpus_pipeline.drop_contaminated(spark, single, str(tmp_path))
    assert {tuple(r) for r in clean.collect()} == expected - {(2, leak)}
