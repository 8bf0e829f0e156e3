"""Language of a text in two steps: first its family, then the language within the family.

Closely related languages differ in few letter sequences, which a classifier
over all languages drowns among the many that tell families apart. So linear
support vector machines first separate each pair of families, and others each
pair of languages within a family. The margins of all machines that concern a
class add up, and the class with the greatest sum wins.

A text is a vector of hashed letter sequences: how often each run of one to
three bytes occurs, damped and scaled to unit length. Fitting takes a bounded
number of texts of each language; each machine is trained in a task of its own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.text_arrays import blocks, read_documents, text_bytes
from scoreline.llm.toxicity import fold

UNDETERMINED = "und"
#: Texts of each language used for fitting, on average over samples.
TEXTS_PER_LANGUAGE = 1000
FEATURES = 2048
PENALTY = 10.0

#: Families by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def letter_features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` values for each text, given in lower case."""
    symbols = np.arange(256, dtype=np.uint32)
    symbols[[c for c in range(128) if not chr(c).isalpha()]] = 0  # digits, marks and spaces only end words
    rows = np.zeros((len(texts), FEATURES), np.float32)
    for first, block in blocks(texts):
        data, offsets = text_bytes(block)
        code = symbols[data]
        pairs = code[:-1] * np.uint32(256) + code[1:]
        triples = pairs[:-1] * np.uint32(256) + code[2:]
        runs = [code + np.uint32(1 << 25), pairs + np.uint32(1 << 24), triples]
        cells = [(run * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1) for run in runs]
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            for n, cell in enumerate(cells):
                if b - a > n:
                    rows[first + i] += np.bincount(cell[a : b - n], minlength=FEATURES)
    np.sqrt(rows, out=rows)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def train_machine(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Weights (the last one constant) of a linear support vector machine with squared hinge loss.

    ``y`` is 1 or -1. Newton steps with conjugate gradients on the rows within the margin.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    cost = penalty * np.where(y > 0, 0.5 / max((y > 0).mean(), 1e-9), 0.5 / max((y < 0).mean(), 1e-9))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ weights) < 1
        rows, costs = x[inside], cost[inside]
        residual = rows.T @ (costs * y[inside]) - weights - rows.T @ (costs * (rows @ weights))
        step, direction, size = np.zeros_like(weights), residual.copy(), residual @ residual
        for _ in range(50):
            if size < 1e-8:
                break
            curved = direction + rows.T @ (costs * (rows @ direction))
            scale = size / (direction @ curved)
            step += scale * direction
            residual = residual - scale * curved
            size, before = residual @ residual, size
            direction = residual + size / before * direction
        weights += step
        if np.array_equal(inside, y * (x @ weights) < 1):
            break
    return weights


Machines = dict[tuple[str, str], np.ndarray]


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], Machines]:
    """Languages found in ``labelled`` (``text, lang``; nulls are ignored) and a machine for each pair.

    Pairs are of families or of languages within one.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    family = {lang: "family " + FAMILY_OF.get(lang, lang) for lang in languages}
    pairs = [*combinations(sorted(set(family.values())), 2)]
    pairs += [(a, b) for a, b in combinations(languages, 2) if family[a] == family[b]]
    if not pairs:
        return languages, {}
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, max(1, counts[lang] // texts_per_language))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), share[F.col("lang")]) == 0)
    problems = F.create_map(*[
        x
        for lang in languages
        for x in (
            F.lit(lang),
            F.array(*[
                F.struct(F.lit(i).alias("problem"), F.lit(1 if pair[0] in (lang, family[lang]) else -1).alias("side"))
                for i, pair in enumerate(pairs)
                if {lang, family[lang]} & set(pair)
            ]),
        )
    ])

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in letter_features(texts)], pa.binary())

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, FEATURES)
        weights = train_machine(x, rows["side"].to_numpy(np.float64))
        return pd.DataFrame({"problem": rows["problem"][:1], "weights": [weights.astype(np.float32).tobytes()]})

    trained = (
        sample.select("lang", features(F.lower("text")).alias("x"))
        .select("x", F.inline(problems[F.col("lang")]))
        .groupBy("problem")
        .applyInPandas(train, "problem int, weights binary")
        .collect()
    )
    return languages, {pairs[row["problem"]]: np.frombuffer(row["weights"], np.float32) for row in trained}


def _choose(classes: list[str], machines: Machines, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The winning class (by number) of each row, and how sure the machines are of it."""
    sums = np.zeros((len(rows), len(classes)))
    for i, j in combinations(range(len(classes)), 2):
        weights = machines.get((classes[i], classes[j]))
        if weights is not None:
            margin = np.clip(rows @ weights[:-1] + weights[-1], -3, 3)
            sums[:, i] += margin
            sums[:, j] -= margin
    best = sums.argmax(axis=1) if len(rows) else np.zeros(0, np.int64)
    return best, 1 / (1 + np.exp(-2 * sums[np.arange(len(rows)), best] / max(1, len(classes) - 1)))


def language_of(text: Column, languages: list[str], machines: Machines) -> Column:
    """A struct for every text: ``lang`` and ``score`` (0 to 1).

    Null texts and those without a letter are undetermined, with score 0.
    """
    families: dict[str, list[str]] = {}
    for lang in languages:
        families.setdefault("family " + FAMILY_OF.get(lang, lang), []).append(lang)
    names = sorted(families)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for first, block in blocks(texts):
            rows = letter_features(block)
            of_family, sure = _choose(names, machines, rows)
            for i, name in enumerate(names):
                own = np.flatnonzero(of_family == i)
                of_lang, surer = _choose(families[name], machines, rows[own])
                found[first + own] = np.array(families[name], object)[of_lang]
                scores[first + own] = (sure[own] if len(names) > 1 else 1.0) * (surer if len(families[name]) > 1 else 1.0)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores)], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    predicted = predict(F.lower(text)) if languages else nothing
    return F.when(text.rlike(r"\p{L}"), predicted).otherwise(nothing)


#: Texts with this remainder of ``crc32(doc_id) % FOLDS`` are never learned from.
FOLDS, HELD_OUT = 4, 2


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every text of the ``documents`` table."""
    docs = read_documents(spark, source)
    languages, machines = fit_languages(docs.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT))
    found = docs.select("doc_id", language_of(F.col("text"), languages, machines).alias("found"))
    return found.select(
        "doc_id",
        (F.coalesce(fold(F.col("doc_id"), FOLDS), F.lit(-1)) == HELD_OUT).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )
