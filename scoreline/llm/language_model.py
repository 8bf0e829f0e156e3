"""Scores of texts under a word model learned from the corpus itself.

**Model.** A backoff automaton over words. Its states are the root and every
word seen in training. From a state, an arc for each word that followed it in
training leads to that word's state; for any other word, a failure arc leads
to the root, which has an arc for every word, known or not. Counts are
smoothed with a Dirichlet prior: a state's arcs and its failure arc share
out one unit of probability, so the scores are proper log-probabilities.
A text is read once from left to right, carrying the state and adding up the
arcs' log-probabilities, with an end mark as its last token.

**Scale.** The automaton grows with the corpus and fits in no single task. Texts
are dealt into groups of a bounded size. Each group asks for the counts of just
the arcs its texts can take; requests go out in key ranges, each range adds up
the counts that the groups report and answers every group; then each group has
its part of the automaton and reads its texts. A group sends each distinct arc
once, so frequent words weigh no more than rare ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.text_arrays import mix, read_documents, split_words
from scoreline.llm.toxicity import fold

#: Text of a group; a longer text is a group of its own or shares one.
GROUP_BYTES = 6 << 20
#: Groups for each key range.
GROUPS_PER_RANGE = 3
#: Weight of the root's probabilities in each state, in tokens.
PRIOR_TOKENS = 200.0

END = np.uint64(0x5BD1E9955BD1E995)


class Tokens(NamedTuple):
    """Tokens of a group of texts, each text followed by its end mark."""

    words: np.ndarray
    arcs: np.ndarray  # a key for each pair of a state and the next word
    starts: np.ndarray  # the first token of each text


def read_tokens(texts: pa.Array) -> Tokens:
    words = split_words(texts)
    starts = words.bounds[:-1] + np.arange(len(texts))
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    states = np.roll(tokens, 1)  # an end mark also stands before each text
    return Tokens(tokens, mix(states * np.uint64(0x9E3779B97F4A7C15) + tokens), starts)


def pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit values, byte by byte over all of them, which compresses small ones well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def distinct_counts(keys: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often each occurs where ``learn`` is set. The lowest bit is not used."""
    ordered = np.sort((keys & ~np.uint64(1)) | learn)
    firsts = np.flatnonzero(np.diff(ordered >> np.uint64(1), prepend=~np.uint64(0)))
    return ordered[firsts] & ~np.uint64(1), np.add.reduceat(ordered & np.uint64(1), firsts)


def _ranges(keys: np.ndarray, n: int) -> np.ndarray:
    """Bounds of ``n`` equal key ranges within ordered keys."""
    edges = [(i << 64) // n for i in range(1, n)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(edges, np.uint64)), [len(keys)]]).astype(np.int64)


def score_texts(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    learn: str = "learn",
    prior_tokens: float = PRIOR_TOKENS,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Scores of all texts under a model of those where the boolean column ``learn`` is true.

    Columns: ``doc_id``, ``n_tokens`` (words and the end mark), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (words by themselves, each count raised by one)
    and ``score``; scores are base-10 logarithms. Only A-Z is lower-cased. A null text counts as
    empty: it has the end mark only. With nothing to learn from, every word is unknown.
    """
    docs = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.coalesce(F.col(learn), F.lit(False)).alias("learn"),
    )
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // group_bytes) + 1
    n_ranges = n // GROUPS_PER_RANGE + 1
    groups = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int"))

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        tokens = read_tokens(pa.array(rows["text"], pa.string()))
        learned = np.repeat(rows["learn"].to_numpy(np.uint64), np.diff(tokens.starts, append=len(tokens.words)))
        columns: dict[str, list] = {"part": [int(rows["part"].iloc[0])] * n_ranges, "key_range": list(range(n_ranges))}
        for name, keys in (("word", tokens.words), ("arc", tokens.arcs)):
            found, counts = distinct_counts(keys, learned)
            cuts = _ranges(found, n_ranges)
            columns[f"{name}_keys"] = [
                pack(np.diff(found[a:b], prepend=np.uint64(0))) for a, b in zip(cuts[:-1], cuts[1:], strict=True)
            ]
            columns[f"{name}_counts"] = [pack(counts[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pd.DataFrame(columns)

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        answer = rows[["part", "key_range"]].copy()
        for name in ("word", "arc"):
            asked = [np.cumsum(unpack(x), dtype=np.uint64) for x in rows[f"{name}_keys"]]
            counts = np.concatenate([unpack(x) for x in rows[f"{name}_counts"]])
            found, place = np.unique(np.concatenate(asked), return_inverse=True)
            totals = np.bincount(place, counts, len(found))
            cuts = np.cumsum([0, *map(len, asked)])
            answer[f"{name}_counts"] = [pack(totals[place[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            if name == "word":
                answer["tokens"], answer["types"] = int(totals.sum()), int((totals > 0).sum())
        return answer

    def read(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        tokens = read_tokens(pa.array(rows["text"], pa.string()))
        answers = answers.sort_values("key_range")
        train_tokens, types = int(answers["tokens"].sum()), int(answers["types"].sum())

        def counts_of(keys: np.ndarray, name: str) -> np.ndarray:
            _, place = np.unique(keys & ~np.uint64(1), return_inverse=True)
            return np.concatenate([unpack(x) for x in answers[f"{name}_counts"]])[place].astype(np.float64)

        seen = counts_of(tokens.words, "word")
        root = (seen + 1) / (train_tokens + types + 1)
        # The state before each token is the word before it. The end mark's state begins every text.
        state = np.roll(seen, 1)
        if len(rows):
            state[tokens.starts] = seen[tokens.starts - 1]
        arc = counts_of(tokens.arcs, "arc")
        failure = prior_tokens / (state + prior_tokens)
        followed = arc / (state + prior_tokens) + failure * root
        steps = np.log10(np.where(arc > 0, followed, failure * root))
        return pd.DataFrame({
            "doc_id": rows["doc_id"],
            "n_tokens": np.diff(tokens.starts, append=len(tokens.words)),
            "n_known": np.add.reduceat((seen > 0).astype(np.int64), tokens.starts),
            "train_tokens": train_tokens,
            "base_score": np.add.reduceat(np.log10(root), tokens.starts),
            "score": np.add.reduceat(steps, tokens.starts),
        })

    keys = "word_keys binary, word_counts binary, arc_keys binary, arc_counts binary"
    requests = groups.groupBy("part").applyInPandas(ask, f"part int, key_range int, {keys}")
    answers = requests.groupBy("key_range").applyInPandas(
        add_up, "part int, key_range int, word_counts binary, arc_counts binary, tokens bigint, types bigint"
    )
    id_type = dict(docs.dtypes)["doc_id"]
    return (
        groups.groupBy("part")
        .cogroup(answers.groupBy("part"))
        .applyInPandas(
            read,
            f"doc_id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
        )
    )


#: Texts with this remainder of ``crc32(doc_id) % FOLDS`` are scored but never learned from.
FOLDS, HELD_OUT = 7, 2


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """Scores of every text of the ``documents`` table, with ``held_out`` after the id."""
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS), F.lit(-1)) == HELD_OUT
    scored = score_texts(read_documents(spark, source).withColumn("learn", ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
