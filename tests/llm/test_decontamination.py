"""Short passages, and passages in scripts without spaces, against an exhaustive search."""

from __future__ import annotations

import random

from scoreline.llm import decontamination


def tables(spark, texts: list, passages: list):
    return (
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"),
        spark.createDataFrame(list(enumerate(passages)), "item_id int, text string"),
    )


def test_short_passages_equal_exhaustive_search(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(40))) for _ in range(80)] + [None, ""]
    passages = [" ".join(rng.choices("abcd", k=rng.randint(1, 7))) for _ in range(60)] + [None, "", "?!", "a a", "A, a!"]
    found = decontamination.find_passages(*tables(spark, texts, passages)).collect()
    words = [(p or "").lower().replace(",", "").replace("!", "").replace("?", "").split() for p in passages]
    assert sorted((r.doc_id, r.item_id, r.edits, r.passage_words) for r in found) == sorted(
        (i, j, 0, len(own)) for i, text in enumerate(texts) for j, own in enumerate(words) if own and f" {' '.join(own)} " in f" {text} "
    )


def edits_within(passage: str, text: str) -> int:
    """Fewest edits from the passage to a stretch of the text, from the whole edit table."""
    row = [0] * (len(text) + 1)
    for number, own in enumerate(passage, 1):
        new = [number]
        for at, other in enumerate(text, 1):
            new.append(min(row[at - 1] + (own != other), row[at] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_characters_are_words_in_scripts_without_spaces(spark):
    # Random characters, made up for the test.
    rng = random.Random(5)
    letters = [chr(c) for start in (0x4E00, 0x3041, 0x0E01) for c in range(start, start + 40)]
    passages = ["".join(rng.choices(letters, k=rng.randint(16, 40))) for _ in range(30)]
    texts = []
    for passage in passages:
        copy = list(passage)
        copy[rng.randrange(len(copy))] = rng.choice(letters)
        texts.append("".join([*rng.choices(letters, k=rng.randrange(60)), *copy, *rng.choices(letters, k=30)]))
    texts += ["".join(rng.choices(letters, k=200)) for _ in range(30)]
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_passages(*tables(spark, texts, passages)).collect()}
    expected = {
        (i, j): edits
        for i, text in enumerate(texts)
        for j, passage in enumerate(passages)
        if (edits := edits_within(passage, text)) <= int(decontamination.MAX_EDITS * len(passage))
    }
    assert len(expected) >= 30 and found.items() <= expected.items()
    assert len(found) >= 0.95 * len(expected)
