"""Text-preparation operators against brute force, round trips and held-out accuracy.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoreline.llm import (
    compression_quality,
    decontamination,
    language_id,
    language_model,
    license_scan,
    near_duplicates,
    personal_data,
    sequence_packing,
    text_arrays,
    toxicity,
    web_derivatives,
)
from scoreline.llm.grouping import connected_components

WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi", "su") for b in ("n", "r", "st", "l") for c in ("a", "e", "ig", "om", "u")]
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.VOCABULARY)


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts, **columns):
    rows = [(i, text, *[column[i] for column in columns.values()]) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ["doc_id", "text", *columns]) if rows else spark.createDataFrame([], "doc_id long, text string")


# --- words and components ---


def test_words_of_a_block():
    texts = ["Ab cd\tab", None, "", " x\n", "é ÉB c" + " " + "d"]
    words = text_arrays.split_words(pa.array(texts))
    expected = [(t or "").encode().lower().split() for t in texts]
    assert np.diff(words.bounds).tolist() == [len(x) for x in expected]
    flat = [w for x in expected for w in x]
    assert all((words.hashes[i] == words.hashes[j]) == (a == b) for i, a in enumerate(flat) for j, b in enumerate(flat))
    assert (words.beginnings(2)[0] == words.hashes[0]) and words.beginnings(1)[0] != words.hashes[0]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 160)}, 199: 199, 200: 199}


# --- quality ---


def test_repetitive_and_encoded_texts_are_rejected(spark):
    noise = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=6000))
    encoded = " ".join(noise[i : i + 60] for i in range(0, 6000, 60))
    varied = " ".join(f"{w} {w}" for w in WORDS[:4] * 60)
    sound = " ".join(a + b for a, b in zip(prose(900, 2).split(), prose(900, 3).split(), strict=True))
    rows = compression_quality.judge_quality(table(spark, [sound, encoded, varied, "too short", None])).collect()
    assert [r.kept for r in sorted(rows)] == [True, False, False, False, False]
    assert [r.base_failed for r in sorted(rows)][:2] == [False, False]


def test_an_encoded_end_is_judged_too(spark):
    letters = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=3800))
    sound = " ".join(a + b for a, b in zip(prose(900, 2).split(), prose(900, 3).split(), strict=True))[:4096]
    row = compression_quality.judge_quality(table(spark, [sound + letters])).first()
    assert not row.base_failed and not row.kept
    assert row.bad_chunk_share == pytest.approx(3800 / 7896)


def test_text_counts():
    text = "a b c d e x a b c d e\n\n#|\na b\na b\n \n "
    assert compression_quality.count_text(text) == (16, 17, 2, 1, 10)
    assert compression_quality.count_text("") == (0, 0, 0, 0, 0)


# --- packing ---


def test_packed_pieces_are_whole_and_sequences_gapless(spark):
    from tokenizers import Tokenizer

    texts = [prose(n, n) for n in range(5, 400, 7)] + [None, "", "  ", "It's naïve – 12%!"] + [prose(30, 1)] * 40
    texts += ["One<|endoftext|>two. <|STARTOFTEXT|> <|startoftext|><|endoftext|>", "<|endoftext|>", " <|endoftext|", "a, b,, (c) ...d"]
    packed = sequence_packing.pack_texts(table(spark, texts), VOCABULARY, length=128)
    rows = packed.select("*", F.crc32("ids").alias("ids_crc32")).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in own] == [(k, 128 * k) for k in range(-(-len(ids) // 128))]
        assert b"".join(r.ids for r in own) == ids.tobytes() and [len(r.ids) for r in own] == [4 * r.length for r in own]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own]
    for number in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 128
    assert len({r.sequence_id for r in rows}) <= 1.05 * total / 128 + 1


def test_plans_hold_every_piece():
    random_lengths = np.random.default_rng(3).integers(300, 1025, 30_000)
    demand = np.bincount(random_lengths, minlength=1025)
    plan = sequence_packing.plan_sequences(demand)
    held = Counter()
    for n, pattern in plan:
        assert sum(length * k for length, k in pattern) <= 1024
        held.update({length: n * k for length, k in pattern})
    assert all(held[length] == n for length, n in enumerate(demand))
    used = sum(n for n, _ in plan)
    assert used <= sum(n for n, _ in sequence_packing._best_fit(demand))
    lengths = np.arange(1025)
    least = max(sequence_packing.fewest_possible(demand, weights * 1.0) for weights in (lengths, lengths > 512, 3 * lengths // 1025))
    assert least <= used <= 1.03 * least


@pytest.mark.parametrize("seed", range(6))
def test_bound_and_plan_of_few_pieces(seed):
    rng = np.random.default_rng(seed)
    demand = np.bincount(rng.integers(1, 21, 9), minlength=21)
    pieces = np.repeat(np.arange(21), demand).tolist()

    def fewest(left, rooms):  # every way to place the pieces
        if not left:
            return len(rooms)
        options = [fewest(left[1:], [*rooms[:i], room - left[0], *rooms[i + 1 :]]) for i, room in enumerate(rooms) if room >= left[0]]
        return min([*options, fewest(left[1:], [*rooms, 20 - left[0]])])

    exact = fewest(sorted(pieces, reverse=True), [])
    assert sequence_packing.fewest_possible(demand, np.arange(21.0)) <= exact
    assert exact <= sum(n for n, _ in sequence_packing.plan_sequences(demand)) <= exact + 1


# --- near duplicates ---


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_equal_brute_force(spark, max_bits):
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for value in list(values):
        for _ in range(rng.randint(0, 4)):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
            values.add(value)
    signed = sorted(near_duplicates._signed(v) for v in values)
    links = near_duplicates.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "f long"), max_bits).collect()
    mask = 2**64 - 1
    assert all(((r.a ^ r.b) & mask).bit_count() <= max_bits for r in links)

    def groups(pairs):
        root = {v: v for v in signed}

        def find(v):
            while root[v] != v:
                v = root[v]
            return v

        for a, b in pairs:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return {v: find(v) for v in signed}

    near = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & mask).bit_count() <= max_bits]
    assert groups([(r.a, r.b) for r in links]) == groups(near)


def test_copies_share_a_group(spark):
    base = prose(3000, 5)
    texts = [prose(50, 1), base, base.upper(), base.replace(base.split()[70], "other", 1), None, "", " \n", "one two", "one  two"]
    rows = sorted(near_duplicates.near_duplicate_groups(table(spark, texts)).collect())
    assert [r.component_id for r in rows] == [0, 1, 1, 1, 4, 4, 4, 7, 7]
    assert rows[4].fingerprint == "0" * 16


# --- toxicity ---


def test_maximal_segments_equal_brute_force():
    rng = np.random.default_rng(0)

    def brute(scores, low, high):
        if low >= high:
            return []
        sums = {(a, b): scores[a:b].sum() for a in range(low, high) for b in range(a + 1, high + 1)}
        (a, b), best = max(sums.items(), key=lambda x: (x[1], x[0][0] - x[0][1]))
        return brute(scores, low, a) + [(a, b)] + brute(scores, b, high) if best > 0 else []

    for _ in range(200):
        scores = rng.normal(-0.2, 1, rng.integers(0, 14))
        assert [s[:2] for s in toxicity.maximal_segments(scores)] == brute(scores, 0, len(scores))


def test_toxic_texts_are_told_apart(spark):
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(1200):
        words = prose(rng.randint(20, 200), i).split()
        labels.append(int(i % 5 == 0))
        if labels[-1]:
            for _ in range(6):
                words.insert(rng.randrange(len(words)), "grumpf" + rng.choice(WORDS))
        texts.append(" ".join(words))
    docs = table(spark, texts, toxic=labels)
    model = toxicity.fit_toxicity(docs.where("doc_id < 900"))
    rows = docs.where("doc_id >= 900").select("toxic", toxicity.toxicity_of(F.col("text"), model).alias("r")).collect()
    assert np.mean([(r.r.score >= 0.7) == r.toxic for r in rows]) > 0.97
    insult = " ".join("grumpf" + word for word in WORDS[:6])
    again = [f"{prose(100, 1)} {insult} {prose(900, 2)} {insult} {prose(100, 3)}", insult, f"{prose(4, 5)} {insult} " * 3000]
    apart, once, often = (r.r for r in table(spark, again).select("doc_id", toxicity.toxicity_of(F.col("text"), model).alias("r")).sort("doc_id").collect())
    assert apart.n_passages == 2 and often.score >= once.score >= 0.7
    empty = table(spark, ["", None]).select(toxicity.toxicity_of(F.col("text"), model).alias("r")).collect()
    assert all(0 <= r.r.score < 0.7 for r in empty)


def test_labels_of_one_kind_or_none(spark):
    docs = table(spark, ["a b", "c"], toxic=[0, 0])
    for labelled in (docs, docs.limit(0)):
        model = toxicity.fit_toxicity(labelled)
        assert all(r.r.score < 0.7 for r in docs.select(toxicity.toxicity_of(F.col("text"), model).alias("r")).collect())


# --- languages ---


def test_languages_within_and_between_families(spark):
    rng = random.Random(6)
    endings = {"de": ["ung", "keit", "lich"], "nl": ["ing", "heid", "lijk"], "es": ["ción", "dad", "mente"], "pt": ["ção", "dade", "mente"]}
    languages = [rng.choice(list(endings)) for _ in range(800)]
    texts = [" ".join(rng.choice(WORDS) + rng.choice(endings[lang]) for _ in range(25)) for lang in languages]
    docs = table(spark, texts, lang=languages)
    known, machines = language_id.fit_languages(docs.where("doc_id < 600"))
    assert known == ["de", "es", "nl", "pt"] and set(machines) == {("de", "nl"), ("es", "pt"), ("family germanic", "family romance")}
    rows = docs.where("doc_id >= 600").select("lang", language_id.language_of(F.col("text"), known, machines).alias("r")).collect()
    assert np.mean([r.r.lang == r.lang for r in rows]) > 0.97
    odd = table(spark, [None, "", "123 !", "é"]).select(language_id.language_of(F.col("text"), known, machines).alias("r")).collect()
    assert [r.r.lang == "und" for r in odd] == [True, True, True, False]
    assert language_id.fit_languages(docs.limit(0)) == ([], {})


# --- language model ---


@pytest.mark.parametrize("group_bytes", [500, 1 << 20])
def test_scores_equal_a_plain_model(spark, group_bytes):
    texts = [prose(n, n % 7).replace("a", "A") for n in range(3, 60)] + [None, "", "never seen"]
    learn = [i % 4 != 0 for i in range(len(texts))]
    rows = language_model.score_texts(table(spark, texts, learn=learn), prior_tokens=5.0, group_bytes=group_bytes).collect()
    tokens = [(t or "").lower().split() + ["<end>"] for t in texts]
    words, pairs = Counter(), Counter()
    for own in (t for t, used in zip(tokens, learn, strict=True) if used):
        words.update(own)
        pairs.update(zip(["<end>", *own], own))
    n, v = sum(words.values()), len(words)
    for r in rows:
        own = tokens[r.doc_id]
        root = [(words[w] + 1) / (n + v + 1) for w in own]
        steps = [(pairs[a, b] + 5 * p) / (words[a] + 5) for a, b, p in zip(["<end>", *own], own, root)]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(words[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(map(math.log10, root)))
        assert r.score == pytest.approx(sum(map(math.log10, steps)))


# --- benchmark passages ---


def test_edited_passages_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(8)
    passages = [prose(rng.randint(16, 60), 1000 + i) for i in range(60)]
    texts = []
    for i, passage in enumerate(passages):
        words = passage.split()
        for _ in range(len(words) // 12):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choices(WORDS, k=rng.randint(0, 1))
        texts.append(f"{prose(rng.randint(0, 80), i)}. {' '.join(words).upper()}, {prose(40, 500 + i)}")
    texts += [prose(300, 5000 + i) for i in range(60)]
    benchmark = table(spark, [*passages, None, "short one"]).withColumnRenamed("doc_id", "item_id")
    rows = decontamination.find_passages(table(spark, texts), benchmark).collect()
    assert all(r.doc_id == r.item_id for r in rows)
    assert len({r.doc_id for r in rows}) >= 0.95 * len(passages)
    assert decontamination.find_passages(table(spark, texts), benchmark.limit(0)).count() == 0


def test_least_edits_equals_the_edit_table():
    rng = random.Random(9)
    for _ in range(200):
        a, b = (rng.choices(range(4), k=rng.randint(1, 9)) for _ in range(2))
        row = list(range(len(a) + 1))
        least = len(a)
        for word in b:
            new = [0]
            for i, own in enumerate(a, 1):
                new.append(min(row[i - 1] + (own != word), row[i] + 1, new[-1] + 1))
            row, least = new, min(least, new[-1])
        places = {word: sum(1 << i for i, own in enumerate(a) if own == word) for word in a}
        assert decontamination.least_edits(places, len(a), b) == least


# --- licences ---


def test_notices_equal_brute_force(spark):
    notices = [notice for _, notice in license_scan.NOTICES]
    texts = [f"{prose(i * 9, i)}\n{notice}.\n{prose(30, i)}" for i, notice in enumerate(notices)]
    texts += ["CC-BY cc by, the MIT  license", "Permission is granted to any person", None, "", prose(500, 1)]
    rows = sorted(license_scan.scan_licenses(table(spark, texts)).collect())
    for r, (label, _) in zip(rows, license_scan.NOTICES):
        assert label in r.labels.split(",") and r.score >= license_scan.CONTAINMENT
    last = rows[len(notices) :]
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in last[:2]] == [(3, 0, 5, "cc-by,mit"), (0, None, None, "")]
    assert [(r.n_words, r.labels, r.score) for r in last[1:]] == [(6, "", 0), (0, "", 0), (0, "", 0), (500, "", 0)]


# --- personal data ---


def test_entities_are_found_like_a_plain_search(spark):
    texts = [
        "mail a.b@c.org_d@e.net, 1.2.3.4 1.2.3.400 00255.1.1.1 1.2.3.4.5",
        "é 4111 1111-1111 1111 x 4111111111111112 😀 +49 (30) 123-4567. +1 2",
        "aaaa@b a@b.c.d-e 41111111111111111111 4111  1111 1111 1111",
        None,
        "",
        "7 " * 5000 + "x" * 50_000 + "@",
    ]
    rows = sorted(personal_data.personal_spans(table(spark, texts)).select("doc_id", personal_data.span_names(F.col("base")).alias("s")).collect())
    assert [r.s for r in rows] == [
        "email:5:14,email:14:22,ip:24:31,ip:42:53,ip:54:61",
        "card:2:21,phone:43:60",
        "email:7:16",
        "",
        "",
        "",
    ]


def test_a_name_that_gives_an_address_away_is_taken_out(spark):
    texts = [f"{prose(12, i)} Zebulon {WORDS[i]} x@y.org {prose(12, 90 + i)}" for i in range(5)] + [prose(60, 50 + i) for i in range(40)]
    rows = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, texts)).collect()}
    assert all("Zebulon" not in text and "x@y.org" not in text for text in rows.values())
    assert all("[EMAIL]" in rows[i] and WORDS[i] in rows[i] for i in range(5))
    assert all(rows[i] == texts[i] for i in range(5, 45))


def test_a_name_that_is_also_in_the_address_is_taken_out(spark):
    texts = [f"{prose(12, i)} Zebulon {WORDS[i]} zebulon@y.org {prose(12, 90 + i)}" for i in range(5)] + [prose(60, 50 + i) for i in range(40)]
    rows = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, texts)).collect()}
    assert all("Zebulon" not in rows[i] and "[EMAIL]" in rows[i] and WORDS[i] in rows[i] for i in range(5))


def test_a_name_far_from_the_address_is_taken_out(spark):
    texts = [f"Dear Zebulon, {prose(60, i)} {WORDS[i]} x@y.org" for i in range(5)] + [prose(60, 50 + i) for i in range(40)]
    rows = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, texts)).collect()}
    assert all("Zebulon" not in rows[i] and "[EMAIL]" in rows[i] and WORDS[i] in rows[i] for i in range(5))


# --- web responses ---


def response(body: bytes, headers: str = "Content-Type: text/html; charset=utf-8", uri: str = "http://a.example/b/c") -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    head = (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: {uri}\r\n"
        f"WARC-Date: 2024-02-03T04:05:06Z\r\nWARC-Payload-Digest: {web_derivatives.digest(body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return head.encode() + block + b"\r\n\r\n"


def test_derived_records_read_back(spark, tmp_path):
    import gzip

    html = "<head><title>T &amp; U</title><style>p{}</style></head><body><p>One <b>two</b><p>thrée<script>no()</script><a href='../d?x=1'>l</a>"
    plain = gzip.compress("just text".encode())
    records = [response(html.encode()), response(plain, "Content-Type: text/plain\r\nContent-Encoding: gzip"), None, b"", b"damaged", response(b"\x00", "Content-Type: image/png")]
    source = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "page_id int, record binary")
    derived = web_derivatives.derive_records(source, carry=("page_id",))
    assert sorted((r.page_id, r.record_type) for r in derived.collect()) == [
        (0, "conversion"), (0, "metadata"), (1, "conversion"), (1, "metadata"), (5, "metadata")
    ]
    web_derivatives.write_records(derived, str(tmp_path / "out"))
    found = [
        web_derivatives.parse_message(record)
        for path in (tmp_path / "out").glob("*.gz")
        for record in web_derivatives.split_records(gzip.decompress(path.read_bytes()))
    ]
    assert len(found) == 5
    assert all(m.get("WARC-Refers-To") == "<urn:uuid:1>" and m.get("WARC-Date") == "2024-02-03T04:05:06Z" for m in found)
    assert all(m.get("WARC-Block-Digest") == web_derivatives.digest(m.body) for m in found)
    texts = {m.body.decode() for m in found if m.get("WARC-Type") == "conversion"}
    assert texts == {"One two\nthrée\nl", "just text"}
    about = next(m.body.decode() for m in found if b"title: T & U" in m.body)
    assert "outlink: http://a.example/d?x=1 a/@href" in about and "payload-digest-valid: true" in about


@pytest.mark.parametrize(
    "html,title,links,text",
    [
        ("a<![foo[ b<p>c", "", [], "ac"),
        ("a<![ 1>b", "", [], "ab"),
        ("a < b & c &amp; d <3 <", "", [], "a < b & c & d <3 <"),
        ("<TITLE> A\n&lt;b> </TITLE><head><p>no</head>x<!-- <a href=q> -->y", "A <b>", [], "xy"),
        ("<a title='href=\"no\" >' HREF = x?a=1&amp;b=2 data-href=no>l</a><img src='p q'><a href>m", "", [("a/@href", "x?a=1&b=2"), ("img/@src", "p q")], "lm"),
        ("<script>if (a<b) '</p>'</SCRIPT >1<style>p</style>2<svg><text>no</text></svg>3<script>no", "", [], "1\n2\n3"),
        ("<head><body>t&#10;u<br/>v<p", "", [], "t u\nv"),
        ("", "", [], ""),
    ],
)
def test_pages_are_read_like_a_browser_would(html, title, links, text):
    page = web_derivatives.read_page(html)
    assert (page.title, page.links, page.text) == (title, links, text)


def test_odd_responses_end_no_job(spark):
    odd = [
        response(b"<p>x", f"Content-Type: text/html; charset={name}") for name in ("idna", "undefined", "punycode", "nothing", "utf-7", "hex", "utf-16")
    ]
    odd += [response(b"<p>x").replace(b"\r\nContent-Length: ", b"\r\nContent-Length: " + length) for length in ("²".encode(), b"-", b"9" * 5000)]
    odd += [response(b"zz\r\nx", "Transfer-Encoding: chunked"), response(b"x", "Content-Encoding: gzip"), response(b"<a href='http://[x'>" * 3)]
    source = spark.createDataFrame([(i, r, "own", 0) for i, r in enumerate(odd)], "page_id int, record binary, derived string, date int")
    found = web_derivatives.derive_records(source, carry=("page_id", "derived", "date", "record"))
    assert found.columns == ["page_id", "derived", *web_derivatives.Derived._fields]
    rows = found.collect()
    assert sorted((r.page_id, r.record_type) for r in rows) == [(i, kind) for i in range(len(odd)) for kind in ("conversion", "metadata")]
    assert all(r.record.endswith("x") for r in rows if r.page_id in (0, 1, 3, 7, 8, 9) and r.record_type == "conversion")
    assert web_derivatives.derive_records(source.limit(0)).collect() == []


def test_long_broken_pages_take_linear_time():
    for part in ("<a ", "<a '", "<!--", "<script>", "<", "&", "<p a=\"", "</"):
        assert web_derivatives.read_page(part * 60_000).title == ""


# --- unusual tables ---

OPERATORS = {
    "quality": compression_quality.judge_quality,
    "packing": lambda docs: sequence_packing.pack_texts(docs, VOCABULARY),
    "personal data": personal_data.personal_spans,
    "redaction": personal_data.sanitise,
    "near duplicates": near_duplicates.near_duplicate_groups,
    "language model": lambda docs: language_model.score_texts(docs.withColumn("learn", F.lit(True))),
    "licences": license_scan.scan_licenses,
    "toxicity": lambda docs: docs.select(
        "doc_id", toxicity.toxicity_of(F.col("text"), toxicity.fit_toxicity(docs.select("text", F.lit(0).alias("toxic"))))
    ),
    "language": lambda docs: docs.select("doc_id", language_id.language_of(F.col("text"), *language_id.fit_languages(docs.withColumn("lang", F.lit("en"))))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_unusual_rows_and_columns(spark, name):
    """Nulls, repeated rows, a very long text and columns named like the operators' own."""
    rows = [(1, None), (1, None), (2, ""), (3, "a b c"), (3, "a b c"), (None, "a b c"), (4, "word " * 300_000), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "*", *[F.lit("x").alias(c) for c in ("f", "part", "base", "_salt", "length", "text_hash", "root", "_key", "words", "piece")]
    )
    if name == "packing":
        assert OPERATORS[name](docs).where("piece = 0").count() == len(rows)
    else:
        assert len(OPERATORS[name](docs).collect()) == len(rows)
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_search_in_unusual_rows(spark):
    docs = table(spark, [None, "", prose(20, 3), prose(20, 3)])
    passages = table(spark, [prose(20, 3)]).withColumnRenamed("doc_id", "item_id")
    assert sorted(r.doc_id for r in decontamination.find_passages(docs, passages).collect()) == [2, 3]
    assert decontamination.find_passages(docs.limit(0), passages).collect() == []
