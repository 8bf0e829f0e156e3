"""Property tests: operators against brute force on random rows with ties, nulls and heavy keys."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scoreline.operators.bands import count_by_band
from scoreline.operators.latest import latest_per_key
from scoreline.operators.quantiles import exact_median

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["a", "b", "heavy", None])
stamps = st.one_of(st.none(), st.sampled_from(["1", "10", "9", "2021-01-01", "2021-01-01 00:00:00", "b"]))
rows_strategy = st.lists(st.tuples(keys, stamps, st.integers(0, 3)), min_size=0, max_size=60)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@SETTINGS
@given(rows=rows_strategy, min_rows=st.sampled_from([1, 5, 1000]))
def test_latest_per_key_equals_brute_force(spark, rows, min_rows):
    df = spark.createDataFrame(rows, "k string, ts string, x int")
    best = {}
    for k, ts, _ in rows:
        if ts is not None and (k not in best or ts > best[k]):
            best[k] = ts
    expected = sorted((r for r in rows if r[1] is not None and best.get(r[0]) == r[1]), key=_key)
    got = sorted((tuple(r) for r in latest_per_key(df, "k", "ts", min_rows=min_rows, max_keys=2).collect()), key=_key)
    assert got == expected


values = st.lists(st.tuples(st.sampled_from(["g1", "g2"]), st.one_of(st.none(), st.integers(-5, 5))), max_size=80)


@SETTINGS
@given(rows=values)
def test_exact_median_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int")
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    expected = {}
    for g, xs in groups.items():
        xs = sorted(xs)
        expected[g] = (len(xs), (xs[(len(xs) - 1) // 2] + xs[len(xs) // 2]) / 2)
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v").collect()}
    assert got == expected


scores = st.lists(st.tuples(st.one_of(st.none(), st.integers(-20, 720)), st.one_of(st.none(), st.just("u"))), max_size=80)


@SETTINGS
@given(rows=scores)
def test_band_counts_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "v int, u string")
    got = {r.bin_name: r.measure for r in count_by_band(df, "v", "u").collect()}
    expected = {}
    for k in range(14):
        lo, hi = (0 if k == 0 else 50 * k + 1), 50 * k + 50
        expected[f"{lo:03d}-{hi:03d}"] = sum(1 for v, u in rows if v is not None and u is not None and lo <= v <= hi)
    assert got == expected


join_keys = st.sampled_from(["a", "b", "c", "hot", None])


@SETTINGS
@given(
    facts=st.lists(st.tuples(join_keys, st.integers(0, 9)), max_size=60),
    lookup_keys=st.sets(st.sampled_from(["a", "b", "hot", "zz"])),
    min_rows=st.sampled_from([1, 3, 1000]),
    how=st.sampled_from(["left", "inner"]),
)
def test_lookup_join_equals_plain_join(spark, facts, lookup_keys, min_rows, how):
    from scoreline.operators.skew import lookup_join

    f = spark.createDataFrame(facts, "k string, x int")
    lk = spark.createDataFrame([(k, k.upper()) for k in sorted(lookup_keys)], "k string, name string")
    got = lookup_join(f, lk, "k", how, min_rows=min_rows, max_keys=2).select("k", "x", "name")
    want = f.join(lk, "k", how).select("k", "x", "name")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.one_of(st.none(), st.integers(0, 3)),
                               st.one_of(st.none(), st.sampled_from(["x", "y"]))), max_size=40))
def test_current_version_equals_brute_force(spark, rows):
    from scoreline.operators.latest import current_version

    df = spark.createDataFrame(rows, "k string, t long, v string")
    got = {r.k: (r.t, r.v, r.versions) for r in current_version(df, "k", "t", {"t": "t", "v": "v"}).collect()}

    def order(row):  # null lowest, compared field by field
        return tuple((x is not None, x if x is not None else 0 if i == 0 else "") for i, x in enumerate(row[1:]))

    expected = {}
    for k in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == k]
        best = max(mine, key=order)
        expected[k] = (best[1], best[2], len(mine))
    assert got == expected


@SETTINGS
@given(links=st.lists(st.tuples(st.integers(0, 12), st.integers(0, 6)), max_size=40))
def test_components_equal_union_find(spark, links):
    from scoreline.operators.graph import connected_components

    rows = [(f"n{a:02d}", f"v{b}") for a, b in links]
    df = spark.createDataFrame(rows, "node string, value string")
    got = {r.node: r.component for r in connected_components(df, hot_min_rows=2, hot_max_keys=2).collect()}

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_value = {}
    for n, v in rows:
        by_value.setdefault(v, set()).add(n)
    linked = set()
    for nodes in by_value.values():
        if len(nodes) > 1:
            nodes = sorted(nodes)
            linked.update(nodes)
            for other in nodes[1:]:
                a, b = find(nodes[0]), find(other)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    expected = {n: find(n) for n in linked}
    assert got == expected


score_texts = st.one_of(st.none(), st.text(alphabet="0123456789+-. \t\nxN/A", max_size=8))


def _strip(text: str) -> str:
    return text.strip(" \t\n\r\f\x0b")


@SETTINGS
@given(texts=st.lists(score_texts, max_size=40))
def test_score_readings_follow_their_rules(spark, texts):
    import re

    from scoreline.functions import score_band_value, score_number

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [(r.n, r.b) for r in df.select(score_number("s").alias("n"), score_band_value("s").alias("b")).collect()]

    def number(t):
        if t is None:
            return None
        s = _strip(t)
        return float(s) if re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", s) else None

    def band_value(t):
        if t is None:
            return None
        m = re.fullmatch(r"([+-]?[0-9]+)([.][0-9]+)?", t)
        return int(m.group(1)) if m and abs(int(m.group(1))) < 2**63 else None

    assert got == [(number(t), band_value(t)) for t in texts]


@SETTINGS
@given(
    rows=st.sets(st.tuples(st.sampled_from(["a", "b", "heavy"]), st.integers(0, 200)), max_size=80),
    partitions=st.sampled_from([1, 3, 7]),
    min_rows=st.sampled_from([1, 10, 1000]),
)
def test_previous_value_equals_brute_force(spark, rows, partitions, min_rows):
    from scoreline.operators.sequence import with_previous

    df = spark.createDataFrame(sorted(rows), "k string, t int")
    got = {(r.k, r.t): r.previous for r in with_previous(df, "k", "t", partitions=partitions,
                                                        min_rows=min_rows, max_keys=2).collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        ts = sorted(t for kk, t in rows if kk == k)
        for i, t in enumerate(ts):
            expected[(k, t)] = ts[i - 1] if i else None
    assert got == expected


@SETTINGS
@given(
    rows=st.sets(st.tuples(st.sampled_from(["a", "heavy"]), st.integers(0, 100)), max_size=60),
    partitions=st.sampled_from([1, 4]),
)
def test_previous_carries_values_including_nulls(spark, rows, partitions):
    from scoreline.operators.sequence import with_previous

    data = [(k, t, None if t % 3 == 0 else f"v{t}") for k, t in sorted(rows)]
    df = spark.createDataFrame(data, "k string, t int, v string")
    out = with_previous(df, "k", "t", "p", value="v", partitions=partitions, min_rows=1, max_keys=1)
    got = {(r.k, r.t): r.p for r in out.collect()}
    expected = {}
    for k in {r[0] for r in data}:
        seq = sorted((t, v) for kk, t, v in data if kk == k)
        for i, (t, _) in enumerate(seq):
            expected[(k, t)] = seq[i - 1][1] if i else None
    assert got == expected
