"""Personal data in texts, and the words that would still give it away.

**Protected entities** are e-mail and IP addresses, card numbers and phone
numbers, found by pattern and checked.

**Disclosing terms.** Hiding an address helps little if a name beside it tells
whose it is. How much a term reveals of an entity is estimated from the whole
corpus: the pointwise mutual information of the two, as a share of the entity's
own information content. That share is 1 if the term never occurs without the
entity. Terms are taken from the whole texts that name the entity and count only
if several different texts hold both, so copies of one text prove nothing. In texts that name the entity, terms above one threshold are
generalised to a placeholder that tells their kind, and those above a higher
one are removed.

Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.grouping import salted_join
from scoreline.llm.text_arrays import read_documents
from scoreline.session import checkpoint_dir

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "generalised", "removed")

# Each pattern starts a match only where an earlier start would not do, which keeps long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# In card numbers, single spaces and hyphens between digits are first replaced by this mark.
JOINT = "\uE000"
CARD = rf"(?<![0-9{JOINT}])[0-9](?:{JOINT}?[0-9]){{11,18}}(?![0-9{JOINT}])"

#: Different texts that must hold both a term and an entity.
MIN_TEXTS = 3
#: Shares of an entity's information from which a term is generalised, and removed.
GENERALISE_FROM, REMOVE_FROM = 0.8, 0.95
#: Up to so many different terms go to all tasks, so that only those are counted in the corpus.
MAX_BROADCAST_TERMS = 100_000

#: Matches that are added up together before they join the rest of a text's.
CHUNK = 256

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = "struct<start:int,kind:int,stop:int,value:string>"


def chunks(values: Column) -> Column:
    """The array in slices of ``CHUNK`` values, at least one.

    Spark copies an array or text each time an aggregate adds to it. Adding within short
    slices first keeps texts with very many matches from taking quadratic time.
    """

    def cut(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(CHUNK))
        return F.transform(starts, lambda start: F.slice(whole, start, F.lit(CHUNK)))

    # as the argument of a function, ``values`` is computed once and not for every slice
    return F.flatten(F.transform(F.array(values), cut))


def matches(text: Column, pattern: Column | str, kind: str) -> Column:
    """Leftmost non-overlapping matches of a pattern as an array of ``SPAN``, in code points."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    none = F.array().cast(f"array<{SPAN}>")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["before"])
        stop = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), stop.alias("stop"), pair["match"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(span.cast(SPAN))).alias("spans"))

    def add_chunk(done: Column, chunk: Column) -> Column:
        last = F.aggregate(chunk, F.struct(done["last"]["at"].alias("at"), none.alias("spans")), add)
        return F.struct(last.alias("last"), F.concat(done["parts"], F.array(done["last"]["spans"])).alias("parts"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda a, b: F.struct(a.alias("before"), b.alias("match")))
    start = F.struct(F.struct(F.lit(0).alias("at"), none.alias("spans")).alias("last"), F.array().cast(f"array<array<{SPAN}>>").alias("parts"))
    return F.aggregate(
        chunks(pairs), start, add_chunk, lambda done: F.flatten(F.concat(done["parts"], F.array(done["last"]["spans"])))
    )


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def entity_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, card and phone numbers of a text, as an array of ``SPAN``."""
    nothing = F.array().cast(f"array<{SPAN}>")
    ip = F.filter(
        matches(text, IP, "ip"),
        lambda s: F.forall(F.split(s["value"], r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike(r"^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z")),
    )
    joined = F.regexp_replace(F.translate(text, JOINT, ""), r"(?<=[0-9])[\x20-](?=[0-9])", JOINT)
    card = F.filter(matches(joined, CARD, "card"), lambda s: F.call_function("luhn_check", digits(s["value"])))
    phone = F.filter(matches(text, PHONE, "phone"), lambda s: F.length(digits(s["value"])).between(9, 15))
    return F.concat(
        F.when(F.contains(text, F.lit("@")), matches(text, EMAIL, "email")).otherwise(nothing),
        F.when(text.rlike(r"[0-9]\.[0-9]"), ip).otherwise(nothing),
        F.when(text.rlike(r"[0-9][0-9\x20-]{10}"), card).otherwise(nothing),
        F.when(text.rlike(r"\+[0-9]"), phone).otherwise(nothing),
    )


def words(text: Column | str) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.split(F.lower(text), NOT_WORDS))


def replaced(text: Column, spans: Column, put: Callable[[Column, Column], Column]) -> Column:
    """The text with ``put(span, at)`` for each span, in order; ``at`` is where the spans before it end."""

    def add(done: Column, span: Column, first: Column, piece: Column) -> Column:
        gap = F.greatest(span["start"] - done["at"], F.lit(0))
        return F.struct(
            F.greatest(done["at"], span["stop"]).alias("at"),
            F.concat(done["text"], F.substring(piece, done["at"] - first + 1, gap), put(span, done["at"])).alias("text"),
        )

    def add_chunk(done: Column, chunk: Column) -> Column:
        # only the piece of text that a slice of spans covers is searched for its spans
        at = done["at"]
        stop = F.greatest(at, F.coalesce(F.array_max(F.transform(chunk, lambda s: s["stop"])), F.lit(0)))
        cut = F.struct(F.substring(done["rest"], F.lit(1), stop - at).alias("piece"), chunk.alias("spans"))
        new = F.transform(
            F.array(cut),
            lambda c: F.aggregate(
                c["spans"], F.struct(at.alias("at"), F.lit("").alias("text")), lambda d, s: add(d, s, at, c["piece"]), lambda d: d["text"]
            ),
        )
        rest = F.substring(done["rest"], stop - at + 1, F.lit(2**31 - 1))
        return F.struct(stop.alias("at"), rest.alias("rest"), F.concat(done["parts"], new).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), text.alias("rest"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(chunks(spans), start, add_chunk, lambda done: F.concat(F.array_join(done["parts"], ""), done["rest"]))


def masked(text: Column, spans: Column) -> Column:
    """The text with a space for each character of the spans, so that all places stay."""
    return replaced(text, spans, lambda span, at: F.repeat(F.lit(" "), span["stop"] - F.greatest(at, span["start"])))


def disclosing_terms(mentions: DataFrame, naming: DataFrame, texts: DataFrame) -> DataFrame:
    """Terms that reveal an entity: ``entity, term, share``, with ``share`` from ``GENERALISE_FROM`` up.

    ``mentions``: ``doc_id, text_hash, entity``, once for each text that names an entity.
    ``naming``: these texts, once each, as ``doc_id, text_hash, text, hidden``: the text without
    its entities, and the words that only these hold.
    ``texts``: every text of the corpus, in column ``text``.
    """
    checkpoint_dir(texts.sparkSession)
    n_texts = texts.count()
    named = (
        mentions.groupBy("entity")
        .agg(F.count(F.lit(1)).alias("n_entity"), F.count_distinct("text_hash").alias("different"))
        .where((F.col("different") >= MIN_TEXTS) & (F.col("n_entity") < n_texts))
        # The share is high enough only if n_term <= n_both * (n_texts / n_entity) ** (1 - GENERALISE_FROM).
        .withColumn("most", F.col("n_entity") * F.pow(n_texts / F.col("n_entity"), F.lit(1 - GENERALISE_FROM)) * (1 + 1e-9))
        .select("entity", "n_entity", "most")
        .checkpoint()
    )
    most = named.agg(F.max("most")).first()[0] or 0.0
    pairs = salted_join(mentions, named, ["entity"]).select(F.struct("doc_id", "text_hash").alias("key"), "entity", "n_entity", "most")
    own = (
        naming.select(F.struct("doc_id", "text_hash").alias("key"), "text")
        .join(pairs.select("key").distinct(), "key", "left_semi")
        .select("key", F.explode(words("text")).alias("term"))
        .where(F.col("term").rlike(r"^\p{L}{2}"))
        .checkpoint()
    )
    terms = own.groupBy("term").count().where(F.col("count").between(MIN_TEXTS, most)).select("term").checkpoint()
    if terms.count() <= MAX_BROADCAST_TERMS:
        terms = F.broadcast(terms)  # else Spark joins the counted words by shuffle
    counted = texts.select(F.explode(words("text")).alias("term"), F.lit(1).alias("n")).union(
        naming.select(F.explode("hidden"), F.lit(-1))
    )
    # words are counted before the join, so its rows are words, not their occurrences
    counts = counted.groupBy("term").agg(F.sum("n").alias("n_term")).where(F.col("n_term") <= most).join(terms, "term", "left_semi")
    information = F.log(n_texts / F.col("n_entity"))
    return (
        salted_join(own, counts, ["term"])
        .join(pairs, "key")
        .where("n_term <= most")
        .groupBy("entity", "term", "n_entity", "n_term")
        .agg(F.count(F.lit(1)).alias("n_both"), F.count_distinct("key.text_hash").alias("different"))
        .where(F.col("different") >= MIN_TEXTS)
        .select("entity", "term", (1 + F.log(F.col("n_both") / F.col("n_term")) / information).alias("share"))
        .where(F.col("share") >= GENERALISE_FROM)
    )


def personal_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text_hash, base, spans`` for every text: spans of entities, and those with disclosing terms.

    Both are arrays of ``SPAN`` in order. A null text has none. The result is checkpointed in part.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    checkpoint_dir(docs.sparkSession)
    marked = (
        texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", F.array_sort(entity_spans(F.col("text"))).alias("base"))
        .withColumn("rest", F.when(F.size("base") > 0, masked(F.col("text"), F.col("base"))))
        .withColumn("hidden", F.when(F.size("base") > 0, F.array_except(words("text"), words("rest"))))
        .select("doc_id", "text_hash", F.col("rest").alias("text"), "hidden", "base")
        .checkpoint()
    )
    naming = marked.where(F.size("base") > 0).dropDuplicates(["doc_id", "text_hash"])
    span = F.col("span")
    mentions = (
        naming.select("doc_id", "text_hash", F.explode("base").alias("span"))
        .select("doc_id", "text_hash", F.concat_ws(":", span["kind"], F.lower(span["value"])).alias("entity"))
        .distinct()
    )
    found = disclosing_terms(mentions, naming, texts).groupBy("entity").agg(F.collect_list(F.struct("term", "share")).alias("terms"))
    revealed = (
        salted_join(mentions, found, ["entity"])
        .select("doc_id", "text_hash", F.inline("terms"))
        .groupBy("doc_id", "text_hash", "term")
        .agg(F.max("share").alias("share"))
        .groupBy("doc_id", "text_hash")
        .agg(*[
            F.collect_list(F.when(condition, F.col("term"))).alias(kind)
            for kind, condition in (
                ("generalised", F.col("share") < REMOVE_FROM),
                ("removed", F.col("share") >= REMOVE_FROM),
            )
        ])
    )
    extra = F.concat(*[
        F.when(
            F.size(f"r.{kind}") > 0,
            matches(
                F.col("text"),
                F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(f"r.{kind}", "|"), F.lit(r")(?![\p{L}\p{N}])")),
                kind,
            ),
        ).otherwise(F.array().cast(f"array<{SPAN}>"))
        for kind in ("generalised", "removed")
    ])
    same = F.col("m.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("m.text_hash") == F.col("r.text_hash"))
    return marked.alias("m").join(revealed.alias("r"), same, "left").select(
        "m.doc_id",
        "m.text_hash",
        "base",
        F.when(F.col("r.text_hash").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", extra))).alias("spans"),
    )


def span_names(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, or by nothing if it is to be removed.

    Of overlapping spans the first one's name stands for all.
    """
    names = F.array(*[F.lit("" if kind == "removed" else f"[{kind.upper()}]") for kind in KINDS])
    clean = replaced(text, spans, lambda span, at: F.when(span["start"] >= at, F.get(names, span["kind"])).otherwise(""))
    return F.when(F.size(spans) > 0, clean).otherwise(text)


def sanitise(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing terms taken out of the text; all columns and rows stay."""
    found = (
        personal_spans(docs, doc_id, text)
        .where(F.size("spans") > 0)
        .dropDuplicates(["doc_id", "text_hash"])
        .select(F.struct("doc_id", "text_hash").alias("_key"), F.col("spans").alias("_spans"))
    )
    rows = docs.select(F.struct(*docs.columns).alias("_row"))
    key = F.struct(F.col(f"_row.{doc_id}").alias("doc_id"), F.xxhash64(F.coalesce(f"_row.{text}", F.lit(""))).alias("text_hash"))
    joined = rows.withColumn("_key", key).join(found, "_key", "left")
    clean = F.when(F.col("_spans").isNotNull(), redacted(F.col(f"_row.{text}"), F.col("_spans"))).otherwise(F.col(f"_row.{text}"))
    return joined.select(*[clean.alias(c) if c == text else F.col(f"_row.`{c}`") for c in docs.columns])


def document_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table: counts by kind, and all spans.

    ``base_sha256`` identifies the entities' spans, ``spans`` lists these and the disclosing terms.
    """
    found = personal_spans(read_documents(spark, source))
    return found.select(
        "doc_id",
        *[
            (F.size("base") - F.size(F.array_remove(F.transform("base", lambda s: s["kind"]), number)))
            .cast("long")
            .alias(f"n_{kind}")
            for number, kind in enumerate(KINDS[:4])
        ],
        F.sha2(span_names(F.col("base")), 256).alias("base_sha256"),
        span_names(F.col("spans")).alias("spans"),
    )
