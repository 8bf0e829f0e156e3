"""Spans of texts with very many of them, and disclosing terms against a plain count."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from scoreline.llm import personal_data


def test_spans_are_replaced_like_in_plain_text(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "CHUNK", 3)
    rng, rows = random.Random(4), []
    for number in range(60):
        text = "".join(rng.choice("aé😀 b") for _ in range(rng.randrange(30)))
        spans = [(start, rng.randrange(6), rng.randint(start + 1, len(text)), "") for start in (rng.randrange(len(text)) for _ in range(rng.randrange(12)) if text)]
        rows.append((number, text, sorted(spans)))
    table = spark.createDataFrame(rows, f"id int, text string, spans array<{personal_data.SPAN}>")
    text, spans = F.col("text"), F.col("spans")
    found = table.select("id", personal_data.masked(text, spans), personal_data.redacted(text, spans)).collect()
    for number, hidden, clean in found:
        _, text, spans = rows[number]
        covered = {i for start, _, stop, _ in spans for i in range(start, stop)}
        assert hidden == "".join(" " if i in covered else c for i, c in enumerate(text))
        expected, at = "", 0
        for start, kind, stop, _ in spans:
            expected += text[at:start]
            if start >= at and personal_data.KINDS[kind] != "removed":
                expected += f"[{personal_data.KINDS[kind].upper()}]"
            at = max(at, stop)
        assert clean == expected + text[at:]


def test_a_log_with_very_many_addresses(spark):
    text = "\n".join(f"10.{i // 250}.{i % 250}.7 GET /é" for i in range(50_000))
    rows = spark.createDataFrame([(1, text), (2, "nothing")], "doc_id int, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(rows).collect()}
    assert clean == {1: "\n".join(["[IP] GET /é"] * 50_000), 2: "nothing"}


def test_disclosing_terms_equal_a_plain_count(spark):
    # Names and addresses are made up; each address mostly stands with a name of its own.
    rng = random.Random(7)
    names, others = ["Zora", "Quill", "Bo", "Yves"], ["red", "blue", "green", "stone", "river", "cloud"]
    texts = []
    for _ in range(120):
        who, words = rng.randrange(12), rng.choices(others, k=4)
        if who < len(names):
            words += [f"u{who}@{names[who].lower()}.org"] + [names[who]] * (rng.random() < 0.8)
        elif who < 6:
            words.append(rng.choice(names))
        rng.shuffle(words)
        texts.append(" ".join(words))

    entity = re.compile(r"[a-z0-9]+@[a-z]+\.org")
    plain = [set(re.findall("[a-z0-9]+", entity.sub(" ", t).lower())) for t in texts]
    n_term = Counter(term for words in plain for term in words)
    holders = defaultdict(list)
    for number, text in enumerate(texts):
        for found in set(entity.findall(text)):
            holders[found].append(number)
    revealed = defaultdict(dict)
    for name, numbers in holders.items():
        if len({texts[i] for i in numbers}) < personal_data.MIN_TEXTS:
            continue
        for term in set().union(*(plain[i] for i in numbers)):
            both = [i for i in numbers if term in plain[i]]
            share = 1 + math.log(len(both) / n_term[term]) / math.log(len(texts) / len(numbers))
            if len({texts[i] for i in both}) >= personal_data.MIN_TEXTS and share >= personal_data.GENERALISE_FROM:
                for i in numbers:
                    revealed[i][term] = max(share, revealed[i].get(term, 0))

    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    kinds = Counter()
    for row in personal_data.personal_spans(rows).collect():
        found = {(s.value.lower(), personal_data.KINDS[s.kind]) for s in row.spans if personal_data.KINDS[s.kind] in ("generalised", "removed")}
        expected = {
            (term, "removed" if share >= personal_data.REMOVE_FROM else "generalised")
            for term, share in revealed[row.doc_id].items()
            if term in plain[row.doc_id]
        }
        assert found == expected
        kinds.update(kind for _, kind in found)
    assert kinds["generalised"] + kinds["removed"] > 10
