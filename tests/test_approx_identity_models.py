"""Approximations within their stated error, identity clusters against a brute
force, and the classifier's accuracy law."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scoreline.operators.graph import connected_components
from scoreline.plans import approx, identity, models
from tests.compare import assert_same_rows, duck

FOLDERS = ["sf0.01", "odd"]


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (0.05 * exact if exact >= 1000 else 10)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_users_by_status_within_bounds(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    exact = duck(src).execute(
        'SELECT coalesce(account."user".employmentStatus, \'\\0null\') AS k, count(DISTINCT uuid) FROM accounts GROUP BY 1'
    ).fetchall()
    est = approx.approx_users_by_status(spark, src).collect()
    assert len(est) == len(exact)
    exact_sorted = sorted(n for _, n in exact)
    est_sorted = sorted(r.user_count for r in est)
    assert all(_within(e, x) for e, x in zip(est_sorted, exact_sorted))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_users_per_bank_within_bounds(spark, data_dir, folder):
    from scoreline.plans.analytics import USERS_BY_BANK_SQL

    src = f"{data_dir}/{folder}"
    exact = dict(duck(src).execute(USERS_BY_BANK_SQL).fetchall())
    est = {r.bank_name: r.user_count for r in approx.approx_users_per_bank(spark, src).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_within_rank_error(spark, data_dir, folder):
    from scoreline.plans import sql_fragments as q

    src = f"{data_dir}/{folder}"
    values = [v for (v,) in duck(src).execute(
        f"WITH {q.SCORE_ROWS} SELECT v FROM (SELECT {q.score_number('score')} AS v FROM score_rows) WHERE v IS NOT NULL"
    ).fetchall()]
    n = len(values)
    for row in approx.approx_score_quantiles(spark, src).collect():
        lo = sum(1 for v in values if v < row.value) + 1
        hi = sum(1 for v in values if v <= row.value)
        target = row.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (row, lo, hi, target)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_median_by_bank_within_rank_error(spark, data_dir, folder):
    from scoreline.plans import sql_fragments as q

    src = f"{data_dir}/{folder}"
    sql = f"""WITH {q.SCORE_ROWS}, {q.LATEST_SCORE_ROWS}, {q.CURRENT_PROFILES}
      SELECT {q.BANK_OF} AS bank_name, {q.score_number('score')} AS v
      FROM latest_score_rows l LEFT JOIN cur ON cur.uuid = l.user_uuid
      WHERE l.user_uuid IS NOT NULL AND {q.score_number('score')} IS NOT NULL"""
    by_bank: dict[str, list[float]] = {}
    for bank, v in duck(src).execute(sql).fetchall():
        by_bank.setdefault(bank, []).append(v)
    got = approx.approx_latest_score_median_by_bank(spark, src).collect()
    assert {r.bank_name for r in got} == set(by_bank)
    for r in got:
        vals = by_bank[r.bank_name]
        n = len(vals)
        assert r["values"] == n
        lo = sum(1 for v in vals if v < r.median) + 1
        hi = sum(1 for v in vals if v <= r.median)
        slack = max(1, 0.01 * n)
        assert lo - slack <= n / 2 <= hi + slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_shared_identity_documents_match_sql(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    assert_same_rows(
        identity.shared_identity_documents(spark, src), duck(src), identity.SHARED_IDENTITY_DOCUMENTS_SQL
    )


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for node, value in pairs:
        by_value.setdefault(value, set()).add(node)
    for nodes in by_value.values():
        nodes = sorted(nodes)
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    linked = {n for nodes in by_value.values() if len(nodes) > 1 for n in nodes}
    comps = {}
    for n in linked:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(ns), len(ns)) for ns in comps.values() for n in ns}


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_clusters_match_union_find(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    accounts = spark.read.parquet(f"{src}/accounts.parquet")
    docs = identity.identity_document_pairs(accounts).select("uuid", F.concat(F.lit("d"), "doc_value").alias("v"))
    mails = identity.email_pairs(accounts).select("uuid", F.concat(F.lit("m"), "address").alias("v"))
    expected = _union_find([tuple(r) for r in docs.unionByName(mails).collect()])
    got = {r.uuid: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(spark, src).collect()}
    assert got == expected


def test_components_follow_long_chains_and_hot_values(spark):
    chain = [(f"n{i:03d}", f"v{i}") for i in range(30)] + [(f"n{i + 1:03d}", f"v{i}") for i in range(30)]
    star = [(f"s{i:03d}", "hot") for i in range(200)] + [("s000", "bridge"), ("n029", "bridge")]
    lonely = [("x", "only-x"), ("x", "only-x")]
    rows = chain + star + lonely
    links = spark.createDataFrame(rows, "node string, value string")
    got = {r.node: r.component for r in connected_components(links, hot_min_rows=5, hot_max_keys=3).collect()}
    expected = {n: c for n, (c, _) in _union_find(rows).items()}
    assert got == expected
    assert "x" not in got


@pytest.mark.parametrize("folder", FOLDERS)
def test_classifier_is_at_least_as_good_as_the_majority_band(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    out = models.score_band_classifier(spark, src)
    assert out.columns == ["user_uuid", "actual_band", "predicted_band"]
    rows = out.collect()
    assert rows and all(r.user_uuid[-1] in "01" for r in rows)
    assert len({r.user_uuid for r in rows}) == len(rows)
    accuracy = sum(r.actual_band == r.predicted_band for r in rows) / len(rows)
    # Most common band among the training users, then its share among held-out labels.
    scores = models._latest_mean_scores(spark.read.parquet(f"{src}/credit_reports.parquet"))
    users = models.user_features(spark.read.parquet(f"{src}/accounts.parquet")).join(scores, "user_uuid")
    train = users.where(~F.substring("user_uuid", -1, 1).isin("0", "1"))
    from scoreline.functions.scores import band_of_value

    counts = train.groupBy(band_of_value("latest_score").alias("b")).count().collect()
    top = max(counts, key=lambda r: (r["count"], [-ord(ch) for ch in r.b])).b
    share = sum(r.actual_band == top for r in rows) / len(rows)
    assert accuracy >= share


def test_risk_segments_cover_users_with_all_three_figures(spark, data_dir):
    out = models.user_risk_segments(spark, f"{data_dir}/sf0.01")
    rows = out.collect()
    assert rows and len({r.user_uuid for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= set(range(4))


def test_risk_segment_features_match_sql(spark, data_dir):
    """The clustering input per user is exact even though the segment labels are not fixed."""
    from scoreline.plans import sql_fragments as q

    src = f"{data_dir}/sf0.01"
    active = q.trim_ws("active_accounts")
    balance = q.trim_ws("outstanding_balance")
    sql = f"""
      WITH {q.SCORE_ROWS}, {q.LATEST_SCORE_ROWS}, {q.LATEST_REPORTS},
      s AS (SELECT user_uuid, avg({q.score_number('score')}) AS latest_score FROM latest_score_rows
            WHERE user_uuid IS NOT NULL GROUP BY 1),
      b AS (SELECT user_uuid,
                   avg(CASE WHEN regexp_matches({active}, '^[0-9]+$') THEN TRY_CAST({active} AS DOUBLE) END)
                     AS active_accounts,
                   avg(CASE WHEN regexp_matches({balance}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                            THEN TRY_CAST({balance} AS DOUBLE) END) AS outstanding_balance
            FROM latest_reports WHERE user_uuid IS NOT NULL GROUP BY 1)
      SELECT s.user_uuid, s.latest_score, b.active_accounts, b.outstanding_balance FROM s JOIN b USING (user_uuid)
      WHERE s.latest_score IS NOT NULL AND b.active_accounts IS NOT NULL AND b.outstanding_balance IS NOT NULL
    """
    out = models.user_risk_segments(spark, src).drop("segment", "employment_status")
    assert_same_rows(out, duck(src), sql)


def test_escaped_and_raw_unicode_read_alike(spark):
    from scoreline.plans.ingest import parsed_account_feed

    # Made-up feed lines: the same bank name written raw and escaped.
    uid = "3c0fd0df-0e25-4ef3-a775-1f27e168f0a7"
    raw = '{"uuid": "%s", "updatedTimestamp": 1, "account": {"user": {"bankName": "Østerfjell"}}}' % uid
    escaped = '{"uuid": "%s", "updatedTimestamp": 1, "account": {"user": {"bankName": "\\u00d8sterfjell"}}}' % uid
    lines = spark.createDataFrame([(1, raw), (2, escaped)], "feed_offset bigint, body string")
    got = [r.b for r in parsed_account_feed(lines).select(F.col("doc.account.user.bankName").alias("b")).collect()]
    assert got == ["Østerfjell", "Østerfjell"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_clusters_match_sql(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    assert_same_rows(identity.identity_clusters(spark, src), duck(src), identity.IDENTITY_CLUSTERS_SQL)
