"""Toxic passages found by maximal scoring segments, with calibrated document scores.

**Words.** Every word gets log-odds: how much likelier it is in toxic texts than
in others. Counts of rare words say little, so they are smoothed with a
Dirichlet prior that comes from the word's beginning, whose own prior comes
from a shorter beginning: unseen forms of a toxic stem score like the stem.
Counts lie in hashed tables of a fixed size.

**Passages.** Log-odds less a small cost per word make ordinary text fall and
toxic text rise. One scan from left to right finds every maximal scoring
segment, that is, each passage that no extension or cut improves.

**Documents.** Long texts have high-scoring passages by chance. Extreme-value
theory gives the chance that ordinary text of the same length has a passage as
good; its two parameters are fitted to labelled clean texts. Evidence of all
significant passages adds up, with less weight for words that the text repeats, and a logistic curve fitted to labelled texts
turns it into a probability.

Word counts come from one half of the labelled texts where the other half is
scored for the calibration, and from both halves afterwards. Equal texts are
in the same half.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.text_arrays import Words, blocks, mix, read_documents, split_words
from scoreline.session import scratch_path

#: At most so many labelled texts are used to fit a model.
MAX_LABELLED = 40_000
THRESHOLD = 0.7

CELLS = 1 << 20
BEGINNINGS = (3, 5, 7)  # bytes
PRIOR_TEXTS = 10.0
COST = 0.25
SIGNIFICANT = 3.0  # natural logarithm of a twentieth, roughly, with the sign changed

SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())


def word_cells(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words of the texts, and their cells in the count tables: from the shortest beginning to the whole word."""
    words = split_words(texts, SEPARATORS)
    levels = [*(words.beginnings(n) for n in BEGINNINGS), words.hashes]
    cells = [(x + np.uint64(i * 0x9E3779B9)) % np.uint64(CELLS) for i, x in enumerate(levels)]
    return words, np.array(cells, np.int32).reshape(len(levels), -1)


def log_odds(toxic: np.ndarray, both: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Log-odds of words for toxic against other texts, from the counts in each cell."""
    share = base = (toxic.sum() + 1) / (both.sum() + 2)
    for level in cells:
        share = (toxic[level].astype(np.float64) + PRIOR_TEXTS * share) / (both[level].astype(np.float64) + PRIOR_TEXTS)
    return np.log(share / (1 - share)) - np.log(base / (1 - base))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), in linear time."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, link
    for at in np.flatnonzero(scores > 0).tolist():
        start, before, after = at, total[at], total[at + 1]
        link = len(found) - 1
        while True:
            while link >= 0 and found[link][2] >= before:
                link = found[link][4]
            if link < 0 or found[link][3] >= after:
                found.append((start, at + 1, before, after, link))
                break
            start, _, before, _, earlier = found[link]
            del found[link:]
            link = earlier
    return [(start, end, float(after - before)) for start, end, before, after, _ in found]


def occurrence(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones there are up to it, itself included."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    result = np.empty(len(values), np.int64)
    result[order] = np.arange(len(values)) - np.searchsorted(ordered, ordered) + 1
    return result


class Passage(NamedTuple):
    """A maximal segment. In ``weight``, the n-th occurrence of a word in the text counts an n-th of the first."""

    start: int
    end: int
    score: float
    weight: float


@dataclass
class ToxicityModel:
    """Word counts and calibration. ``rate`` and ``scale`` are the extreme-value parameters."""

    toxic: np.ndarray
    both: np.ndarray
    rate: float = 1.0
    scale: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0

    def passages(self, texts: pa.Array) -> list[tuple[int, list[Passage]]]:
        """For each text its number of words and maximal segments, as word numbers within the text."""
        words, cells = word_cells(texts)
        scores = log_odds(self.toxic, self.both, cells) - COST
        raised = np.flatnonzero(scores > 0)
        text = np.searchsorted(words.bounds, raised, "right")
        gains, new = np.zeros(len(scores) + 1), np.zeros(len(scores) + 1)
        gains[raised + 1] = scores[raised]
        new[raised + 1] = scores[raised] / occurrence(words.hashes[raised] ^ mix(text.astype(np.uint64)))
        gains, new = np.cumsum(gains), np.cumsum(new)
        return [
            (int(b - a), [
                Passage(start, end, score, score * float((new[a + end] - new[a + start]) / (gains[a + end] - gains[a + start])))
                for start, end, score in maximal_segments(scores[a:b])
            ])
            for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)
        ]

    def surprise(self, score: float, n_words: int) -> float:
        """Minus the logarithm of the expected number of passages as good in ordinary text."""
        return self.rate * score - float(np.log(self.scale * max(n_words, 1)))

    def evidence(self, n_words: int, segments: list[Passage]) -> float:
        """The best passage's surprise, and that of every other significant one, by their weights."""
        found = sorted((self.surprise(passage.weight, n_words) for passage in segments), reverse=True)
        return sum([found[0], *(x for x in found[1:] if x > SIGNIFICANT)]) if found else self.surprise(0.0, n_words)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * evidence, -30, 30)))


def _logistic_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression, slightly held back so that separable data converge."""
    design = np.stack([np.ones_like(x), x], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.diag([1e-3, 1e-1])
        step = np.linalg.solve(hessian, design.T @ (y - p) - np.array([1e-3, 1e-1]) * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit a model to ``labelled``: columns ``text`` and ``toxic`` (0 or 1), at most ``MAX_LABELLED`` rows.

    Null labels are ignored. Without any text of one kind every score is the share of toxic texts.
    """
    rows = labelled.where("toxic is not null").select(
        F.lower(F.coalesce("text", F.lit(""))).alias("text"),
        F.col("toxic").cast("int").alias("toxic"),
        F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"),
    )

    def count(batches):
        counts = np.zeros((4, CELLS), np.int32)
        for batch in batches:
            for first, block in blocks(batch.column("text")):
                words, cells = word_cells(block)
                group = 2 * batch.column("half").to_numpy() + batch.column("toxic").to_numpy()
                text = np.repeat(np.arange(len(block)), np.diff(words.bounds))
                found = np.unique(text * CELLS + cells)  # a text counts once for each of its words
                of_cell = group[first + found // CELLS]
                for g in range(4):
                    np.add.at(counts[g], found[of_cell == g] % CELLS, 1)
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(x[used].astype(np.int64)) for x in counts)], ["cell", "g0", "g1", "g2", "g3"])

    schema = "cell bigint, g0 bigint, g1 bigint, g2 bigint, g3 bigint"
    sums = rows.mapInArrow(count, schema).groupBy("cell").agg(*[F.sum(f"g{g}").alias(f"g{g}") for g in range(4)])
    table = sums.toArrow()  # one row per cell at most
    counts = np.zeros((2, 2, CELLS), np.float32)
    for g in range(4):
        counts[g // 2, g % 2, table["cell"].to_numpy()] = table[f"g{g}"].to_numpy()
    by_half = [ToxicityModel(counts[1 - half, 1], counts[1 - half].sum(axis=0)) for half in range(2)]

    def score(batches):
        for batch in batches:
            halves = batch.column("half").to_numpy()
            best, evidence, n_words = np.zeros(len(halves)), np.zeros(len(halves)), np.zeros(len(halves), np.int64)
            for half, model in enumerate(by_half):
                chosen = np.flatnonzero(halves == half)
                texts = batch.column("text").take(pa.array(chosen))
                for first, block in blocks(texts):
                    for i, (n, segments) in zip(chosen[first:].tolist(), model.passages(block), strict=False):
                        n_words[i], best[i] = n, max((passage.weight for passage in segments), default=0.0)
                        evidence[i] = model.evidence(n, segments)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(n_words), pa.array(best), pa.array(evidence)], ["toxic", "n", "best", "evidence"]
            )

    score_schema = "toxic int, n bigint, best double, evidence double"
    scored = rows.mapInArrow(score, score_schema).toPandas()
    model = ToxicityModel(counts[:, 1].sum(axis=0), counts.sum(axis=(0, 1)))
    clean = scored[scored.toxic == 0]
    if clean.empty or len(clean) == len(scored):
        share = float(scored.toxic.mean()) if len(scored) else 0.0
        model.intercept, model.slope = float(np.log((share + 1e-6) / (1 - share + 1e-6))), 0.0
        return model
    # Gumbel: the spread of the best scores gives the rate, their level by length the scale.
    spread = max(float(clean.best.std()) if len(clean) > 1 else 0.0, 0.25)
    model.rate = min(np.pi / (np.sqrt(6) * spread), 3.0)
    model.scale = len(clean) / float((clean.n.clip(1) * np.exp(-model.rate * clean.best)).sum())
    for half in by_half:
        half.rate, half.scale = model.rate, model.scale
    scored = rows.mapInArrow(score, score_schema).toPandas()  # again, as evidence depends on the two parameters
    model.intercept, model.slope = _logistic_fit(scored.evidence.to_numpy(), scored.toxic.to_numpy(np.float64))
    return model


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """A struct for every text: ``score`` (0 to 1) and ``n_passages``, the significant ones.

    A null text counts as empty, and an empty one scores as ordinary text.
    """
    @F.arrow_udf("struct<score:double,n_passages:int>")
    def judge(texts: pa.Array) -> pa.Array:
        evidence, passages = [], []
        for _, block in blocks(texts):
            for n, segments in model.passages(block):
                evidence.append(model.evidence(n, segments))
                passages.append(sum(model.surprise(passage.score, n) > SIGNIFICANT for passage in segments))
        scores = model.probability(np.array(evidence, np.float64))
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(passages, pa.int32())], ["score", "n_passages"])

    return judge(F.lower(text))


#: Labels of texts with this remainder of ``crc32(doc_id) % FOLDS`` are never learned from.
FOLDS, HELD_OUT = 3, 1


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a text, from its id written as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def learn_toxicity(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> ToxicityModel:
    """Fit a model to the texts of ``docs`` whose ids have a usable label in ``labels``.

    The held-out fold is left out, and beyond ``limit`` labels those with the
    smallest hashed ids are taken. An id with several texts gives one of them.
    The sample is stored, so that ``docs`` is read once.
    """
    usable = labels.where(F.col("toxic").isNotNull() & (fold(F.col("doc_id"), FOLDS) != HELD_OUT))
    sample = usable.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    path = scratch_path(docs.sparkSession, "labelled")
    labelled.write.parquet(path)
    return fit_toxicity(docs.sparkSession.read.parquet(path))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """``doc_id, held_out, score, predicted, n_passages`` for every text of the ``documents`` table."""
    docs = read_documents(spark, source)
    model = learn_toxicity(docs, spark.read.parquet(f"{source.rstrip('/')}/labels.parquet"))
    scored = docs.select("doc_id", toxicity_of(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id",
        (F.coalesce(fold(F.col("doc_id"), FOLDS), F.lit(-1)) == HELD_OUT).alias("held_out"),
        "found.score",
        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
        "found.n_passages",
    )
