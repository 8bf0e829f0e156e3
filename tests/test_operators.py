"""Operators and column functions on small rows built here, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scoreline.functions import (
    band_of_value,
    is_lower_uuid,
    normalise_bank,
    pulled_at,
    score_band_value,
    score_number,
)
from scoreline.operators.bands import band_join, count_by_band, score_bins
from scoreline.operators.checks import distinct_key_count, key_coverage, reconcile
from scoreline.operators.latest import current_version, latest_per_key
from scoreline.operators.skew import hot_keys, lookup_join


def test_score_number_reads_trimmed_decimals_only(spark):
    texts = ["455", "455.5", " 455 ", "-1", "999", "N/A", "", None, "1e2", "NaN", "\t7\n", "+3"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(score_number("s")).collect()]
    assert got == [455.0, 455.5, 455.0, -1.0, 999.0, None, None, None, None, None, 7.0, 3.0]


def test_band_value_truncates_plain_decimals_and_drops_padding(spark):
    texts = ["50.9", "700.5", " 60 ", "1e2", ".5", "-0.5", "51", "50.", None, "99999999999999999999", "455\n"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(score_band_value("s")).collect()]
    assert got == [50, 700, None, None, None, 0, 51, None, None, None, None]


@pytest.mark.parametrize(
    "value,band",
    [(0, "000-050"), (50, "000-050"), (50.5, "051-100"), (51, "051-100"), (100, "051-100"),
     (650, "601-650"), (651, "651-700"), (700, "651-700"), (700.1, "out_of_range"),
     (-0.1, "out_of_range"), (None, None)],
)
def test_band_edges_are_closed_at_both_ends(spark, value, band):
    df = spark.createDataFrame([(None if value is None else float(value),)], "v double")
    assert df.select(band_of_value("v")).first()[0] == band


def test_score_bins_are_fourteen_closed_ranges(spark):
    rows = score_bins(spark).orderBy("_band").collect()
    assert [(r.bin_name, r["min"], r["max"]) for r in rows[:2]] == [("000-050", 0, 50), ("051-100", 51, 100)]
    assert (rows[-1].bin_name, rows[-1]["min"], rows[-1]["max"]) == ("651-700", 651, 700)
    assert len(rows) == 14


def test_bank_names_normalise_case_and_outer_spaces(spark):
    names = ["Østerfjell Bank ", "ØSTERFJELL BANK", " østerfjell bank", "", "   ", None, "Two  Spaces"]
    df = spark.createDataFrame([(n,) for n in names], "b string")
    got = [r[0] for r in df.select(normalise_bank("b")).collect()]
    assert got == ["ØSTERFJELL BANK"] * 3 + ["UNKNOWN"] * 3 + ["TWO  SPACES"]


def test_pull_times_parse_both_forms_as_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame(
            [("2021-01-05T06:49:28.936Z",), ("2021-01-05 06:49:28",), ("2021-01-05",), (None,), ("junk",)],
            "t string",
        )
        got = [r[0] for r in df.select(F.unix_micros(pulled_at("t"))).collect()]
        assert got == [1609829368936000, 1609829368000000, None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lower_uuid_rule(spark):
    ids = ["3c0fd0df-0e25-4ef3-a775-1f27e168f0a7", "3C0FD0DF-0E25-4EF3-A775-1F27E168F0A7", "12345", None,
           " 3c0fd0df-0e25-4ef3-a775-1f27e168f0a7", "3c0fd0df-0e25-4ef3-a775-1f27e168f0a7\n"]
    df = spark.createDataFrame([(i,) for i in ids], "u string")
    assert [r[0] for r in df.select(is_lower_uuid("u")).collect()] == [True, False, False, False, False, False]


def _latest_brute(rows):
    best = {}
    for k, ts, _ in rows:
        if ts is not None and (k not in best or ts > best[k]):
            best[k] = ts
    return [(k, ts, x) for k, ts, x in rows if ts is not None and best.get(k) == ts]


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


ROWS = [
    ("u1", "9", 1), ("u1", "10", 2), ("u1", "9", 3), ("u1", "9", 3), ("u2", None, 4), (None, "5", 5),
    (None, "5", 6), (None, None, 7), ("u3", "2021-01-01 00:00:00", 8), ("u3", "2021-01-01T00:00:00.000Z", 9),
] + [("hot", f"{i % 7}", i) for i in range(100, 160)]


@pytest.mark.parametrize("min_rows", [1, 1000])
def test_latest_per_key_keeps_ties_by_text_order_on_both_paths(spark, min_rows):
    df = spark.createDataFrame(ROWS, "k string, ts string, x int")
    out = latest_per_key(df, "k", "ts", min_rows=min_rows, max_keys=2)
    assert _sorted(out.collect()) == _sorted(_latest_brute(ROWS))


def test_hot_keys_are_the_largest_within_the_cap(spark):
    df = spark.createDataFrame(
        [("hot",)] * 50 + [("warm",)] * 20 + [("mild",)] * 10 + [(f"k{i}",) for i in range(50)], "k string"
    )
    assert [r.k for r in hot_keys(df, ["k"], min_rows=5, max_keys=2).collect()] == ["hot", "warm"]
    assert hot_keys(df, ["k"], min_rows=100) is None


def test_lookup_join_matches_plain_join_on_both_paths(spark):
    facts = spark.createDataFrame(
        [("hot", i) for i in range(40)] + [("a", 1), ("b", 2), (None, 3), ("missing", 4)], "k string, x int"
    )
    lookup = spark.createDataFrame([("hot", "H"), ("a", "A"), ("b", "B")], "k string, name string")
    for min_rows in (1, 10_000):
        got = sorted(lookup_join(facts, lookup, "k", "left", min_rows=min_rows).collect(), key=str)
        want = sorted(facts.join(lookup, "k", "left").select("k", "x", "name").collect(), key=str)
        assert [tuple(r) for r in got] == [tuple(r) for r in want]
        inner = lookup_join(facts, lookup, "k", "inner", min_rows=min_rows).count()
        assert inner == 42


def test_current_version_prefers_greatest_time_null_lowest(spark):
    df = spark.createDataFrame(
        [("a", None, "x"), ("a", 5, "old"), ("a", 7, "new"), ("b", None, "only"), ("c", 3, "p"), ("c", 3, "p")],
        "k string, t long, v string",
    )
    got = {r.k: (r.v, r.versions) for r in current_version(df, "k", "t", {"v": "v"}).collect()}
    assert got == {"a": ("new", 3), "b": ("only", 1), "c": ("p", 2)}


def test_count_by_band_zero_fills_and_counts_non_null_measure(spark):
    df = spark.createDataFrame([(0, "u"), (50, "u"), (51, None), (700, "u"), (701, "u"), (-1, "u")], "v int, u string")
    got = {r.bin_name: r.measure for r in count_by_band(df, "v", "u").collect()}
    assert len(got) == 14 and got["000-050"] == 2 and got["051-100"] == 0 and got["651-700"] == 1
    grouped = count_by_band(df.withColumn("g", F.lit("G")), "v", "u", group_by=["g"]).collect()
    assert len(grouped) == 14


def test_band_join_keeps_empty_bands_once(spark):
    df = spark.createDataFrame([(10, "r1"), (10, "r2"), (690, "r3"), (800, "r4")], "v int, id string")
    rows = band_join(df, "v", ["id"]).collect()
    assert len(rows) == 3 + 12
    assert sorted(r.id for r in rows if r.bin_name == "000-050") == ["r1", "r2"]
    assert [r.id for r in rows if r.bin_name == "101-150"] == [None]


def test_checks(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    row = distinct_key_count(df, "k").first()
    assert (row.rows, row.distinct_keys) == (4, 3)
    ok = reconcile(df.agg(F.count("k")), df.agg(F.count("k"))).first()
    assert (ok.expected, ok.actual, ok.ok) == (3, 3, True)
    other = spark.createDataFrame([("a",), ("c",)], "k string")
    cov = key_coverage(df, "k", other, "k").first()
    assert (cov.a_keys, cov.b_keys, cov.missing, cov.extra, cov.ok) == (3, 2, 2, 1, False)


def test_recommended_settings_apply_to_a_session(spark):
    from scoreline.session import RECOMMENDED_CONF, apply_recommended_conf, checkpoint_dir

    assert apply_recommended_conf(spark) is spark
    for key, value in RECOMMENDED_CONF.items():
        assert spark.conf.get(key) == value
    assert checkpoint_dir(spark)


def _median(xs):
    xs = sorted(xs)
    n = len(xs)
    return (xs[(n - 1) // 2] + xs[n // 2]) / 2


def test_exact_median_matches_brute_force_with_ties_and_small_groups(spark):
    import random

    rng = random.Random(5)
    rows = [("one", 7.0)] + [("two", 1.0), ("two", 4.0)]
    rows += [("ties", 3.0)] * 500 + [("ties", float(i)) for i in range(300)]
    rows += [("wide", float(rng.randint(-1000, 1000))) for _ in range(3001)]
    rows += [("even", float(rng.random())) for _ in range(2000)] + [("nulls", None), ("nulls", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    from scoreline.operators.quantiles import exact_median

    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: (len(xs), pytest.approx(_median(xs))) for g, xs in groups.items()}


def test_shuffle_partitions_follow_the_input_size():
    from scoreline.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 1
    assert shuffle_partitions_for(256 * 1024 * 1024) == 1
    assert shuffle_partitions_for(256 * 1024 * 1024 + 1) == 2
    assert shuffle_partitions_for(10 * 1024**4) == 40_960
    assert shuffle_partitions_for(100 * 1024**4) == 100_000


def test_previous_values_of_a_long_key_equal_lag(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from scoreline.operators.sequence import with_previous

    rows = spark.range(0, 200_000, 1, 8).select(
        F.lit("one").alias("k"), (F.xxhash64("id") % 1_000_003).alias("x"), "id", F.hash("id").cast("string").alias("other")
    ).select("k", F.struct("x", "id").alias("at"), "other")
    got = with_previous(rows, "k", "at", "before", value="other", partitions=8)
    expected = rows.withColumn("before", F.lag("other").over(Window.partitionBy("k").orderBy("at")))
    assert got.exceptAll(expected).count() == 0
    assert got.count() == 200_000


def test_latest_rows_of_a_key_with_many_ties(spark):
    from pyspark.sql import functions as F

    from scoreline.operators.latest import latest_per_key

    rows = spark.range(150_000).select(
        F.lit("heavy").alias("k"), F.when(F.col("id") < 100_000, "2").otherwise("1").alias("at")
    ).union(spark.createDataFrame([("light", "1"), ("light", "0"), (None, "5")], "k string, at string"))
    latest = latest_per_key(rows, "k", "at")
    assert {(r.k, r.at): r["count"] for r in latest.groupBy("k", "at").count().collect()} == {
        ("heavy", "2"): 100_000, ("light", "1"): 1, (None, "5"): 1
    }
    assert latest.columns == ["k", "at"]
