"""Line removal, collocations and whitening against plain Python over small tables made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreline.llm import collocations, embedding_whitening, line_dedup

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# --- shared lines ---


def key(line: str) -> str:
    return line.strip(SPACE).translate(LOWER)


def documents_with_shared_lines(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    lines = ["Home", " home\t", "HOME", "About É", "about é", "", "  ", "Terms\r", "x\x1c"]
    texts = ["\n".join(rng.choices(lines + [f"own {i} {k}" for k in range(4)], k=rng.randint(1, 9))) for i in range(60)]
    return [*texts, None, "", "\n", "menu\n" * 500 + "menu"]


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_equal_brute_force(spark, keep_first):
    texts = documents_with_shared_lines(1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = line_dedup.shared_lines(docs, 10, keep_first, with_text=True).select(
        "*", line_dedup.kept_text("text", "keep").alias("kept"), line_dedup.kept_sha256("text", "keep").alias("sha")
    )
    held = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")} if k)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    kept_of_key = Counter()
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        keep = line_dedup.read_bitmap(rows[i].keep, len(lines)).tolist()
        kept_of_key.update(key(line) for line, k in zip(lines, keep, strict=True) if k and held[key(line)] >= 10)
        if not keep_first:
            assert keep == [held[key(line)] < 10 for line in lines]
        kept = "\n".join(line for line, k in zip(lines, keep, strict=True) if k)
        assert (rows[i].n_lines, rows[i].n_dropped, rows[i].kept) == (len(lines), keep.count(False), kept)
        assert rows[i].sha == hashlib.sha256(kept.encode()).hexdigest()
    assert kept_of_key == (Counter({k: 1 for k, n in held.items() if n >= 10}) if keep_first else Counter())


def test_shared_lines_of_unusual_rows(spark):
    rows = [(None, "a\nb")] * 3 + [(i, "a") for i in range(8)] + [(1, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit(0).alias("position"), F.lit("x").alias("lang"))
    assert {r.n_dropped for r in line_dedup.shared_lines(docs, 9).collect()} == {1}  # repeated rows count as one document
    assert {r.n_dropped for r in line_dedup.shared_lines(docs, 10).collect()} == {0}
    assert line_dedup.shared_lines(docs.limit(0)).collect() == []


# --- collocations ---


def plain_collocations(rows: list[tuple[str | None, str | None]], top: int, least: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        n = sum(v for phrase, v in found.items() if len(phrase) == 1)
        longer = [(phrase, v) for phrase, v in found.items() if len(phrase) == 3 and v >= least]
        scored = []
        for phrase, a in found.items():
            if len(phrase) == 1 or a < least:
                continue
            if len(phrase) == 2 and any(phrase in (x[:2], x[1:]) and 100 * v >= 50 * a for x, v in longer):
                continue
            cuts = [(10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


@pytest.mark.parametrize("top", [3, 10_000])
def test_collocations_equal_brute_force(spark, top, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 3000)
    rng = random.Random(2)
    words = ["Ab", "ab", "b", "é", "a\x01", "\x1c", "c'd", "zz", "q"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ;"]
    rows = [
        (rng.choice(["en", "en", "fr", None, "x y"]), "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 60))))
        for _ in range(300)
    ]
    rows += [("en", None), ("de", ""), (None, " . ")] + [("en", "one long passage that many documents repeat word for word")] * 12
    docs = spark.createDataFrame(rows, "lang string, text string").select("*", F.lit(1).alias("phrase"), F.lit(1).alias("n"))
    found = collocations.collocations(docs.repartition(4), top, 10).collect()
    assert sorted(tuple(r)[:8] for r in found) == plain_collocations(rows, top, 10)
    passage = {r.path_words for r in found if r.phrase in ("one long passage", "repeat word for", "word for word")}
    assert passage == {10}


def test_no_texts_have_no_collocations(spark):
    docs = spark.createDataFrame([("en", ""), (None, None)], "lang string, text string")
    assert collocations.collocations(docs).collect() == []
    assert collocations.collocations(docs.limit(0)).collect() == []


# --- whitening ---


def vectors(spark, rows, kind="double"):
    return spark.createDataFrame([(i, None if r is None else list(map(float, r))) for i, r in enumerate(rows)], f"vec_id long, embedding array<{kind}>")


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    mixed = rng.normal(size=(400, 7)) * [9, 5, 3, 2, 1, 0.5, 0.2] @ rng.normal(size=(7, 7)) + 5000
    rows = np.hstack([mixed, mixed[:, :1], np.ones((400, 1))])  # one dimension twice, one constant
    found = embedding_whitening.whiten_vectors(vectors(spark, rows).repartition(3)).collect()
    x = np.floor(rows * 64).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:7], axes[:, ::-1][:, :7]
    white = np.zeros((400, 7))
    for r in found:
        white[r.vec_id, r.component - 1] = r.whitened
    assert len(found) == 400 * 7 and {r.n for r in found} == {400}
    expected = centred @ axes / np.sqrt(values)
    signs = np.sign((white * expected).sum(axis=0))
    assert np.allclose(white, expected * signs, atol=1e-6)
    assert np.allclose(sorted({r.explained for r in found}, reverse=True), values / (centred**2).sum() * len(x))
    assert max(r.identity_error for r in found) < 1e-9
    exact = [sum((400 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0), strict=True)) for row in x]
    assert all(r.deviation == exact[r.vec_id] for r in found)


def test_sums_of_great_entries_are_exact(spark):
    rows = [[1e9 + i, -3e12 * i, i % 2] for i in range(20)]
    usable = embedding_whitening.usable_vectors(vectors(spark, rows), "vec_id", "embedding")
    n, sums = embedding_whitening.entry_sums(usable)
    x = [[int(np.floor(v * 64)) + 1_000_000 for v in row] for row in rows]
    assert (n, sums) == (20, [sum(column) for column in zip(*x, strict=True)])
    scatter = embedding_whitening.centred_scatter(usable, n, sums)
    exact = [[sum((n * a[i] - sums[i]) * (n * a[j] - sums[j]) for a in x) / n**2 for j in range(3)] for i in range(3)]
    assert np.allclose(scatter, exact, rtol=1e-15)


def test_unusable_vectors_are_left_out(spark):
    rows = [[1, 2], [2, 1], [4, 4], None, [float("nan"), 1], [float("inf"), 1], [1e300, 1], [], [1, 2, 3], [1, 2]]
    docs = vectors(spark, rows, "float").union(spark.createDataFrame([(99, [1.0, None])], "vec_id long, embedding array<float>"))
    found = embedding_whitening.whiten_vectors(docs.withColumn("x", F.lit(1)).withColumn("n", F.lit(1)))
    assert {r.vec_id for r in found.collect()} == {0, 1, 2, 9} and found.count() == 8
    assert embedding_whitening.whiten_vectors(docs.where("vec_id = 0")).collect() == []
    assert embedding_whitening.whiten_vectors(docs.limit(0)).collect() == []
