"""The four CSV reports and the all-reports job on a hand-built edge fixture."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from scoreline.plans import reports
from tests.fixtures import EDGE_ACCOUNTS, EDGE_REPORTS, write_source

BATCH = datetime(2024, 5, 6, 7, 8, 9, 123000, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_source(spark, str(tmp_path_factory.mktemp("edge")), EDGE_ACCOUNTS, EDGE_REPORTS)


def _naive(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


def test_average_counts_every_block_of_every_report(spark, edge, tmp_path):
    rows = reports.report_average_score(spark, edge, str(tmp_path), BATCH).collect()
    assert len(rows) == 1
    assert rows[0].average_credit_score == pytest.approx(360.39)
    assert rows[0].batch_timestamp == _naive(BATCH)


def test_employment_status_fills_null_after_counting(spark, edge, tmp_path):
    rows = reports.report_employment_status(spark, edge, str(tmp_path), BATCH).collect()
    got = sorted((r.employment_status, r.user_count) for r in rows)
    assert got == [("FT_EMPLOYED", 2), ("STUDENT", 2), ("Unknown", 1), ("Unknown", 1)]


def test_score_distribution_uses_latest_text_time_and_bands(spark, edge, tmp_path):
    rows = reports.report_score_distribution(spark, edge, str(tmp_path), BATCH).collect()
    got = {r.bin_name: r.measure for r in rows}
    assert len(rows) == 14
    assert got["000-050"] == 3 and got["051-100"] == 1 and got["651-700"] == 2
    assert sum(got.values()) == 6
    assert {r.measure_label for r in rows} == {"count('user-uuid)"}


def test_bank_enrichment_keeps_every_account_row(spark, edge, tmp_path):
    rows = reports.report_bank_enrichment(spark, edge, str(tmp_path), BATCH).collect()
    got = sorted(
        (r.user_uuid, r.number_of_active_bank_accounts, r.total_outstanding_balance) for r in rows
    )
    assert got == sorted([
        ("a", "2", "200"), ("b", "1", "007"), ("b", "1", "007"), ("c", "0", "0"),
        ("c", "1", "10"), ("d", "4", "400"), ("e", None, None), ("f", None, None),
    ])
    c_rows = [r for r in rows if r.user_uuid == "c"]
    assert {(r.employment_status, r.bank_name) for r in c_rows} == {("Unknown", "Unknown")}


def test_csv_reports_append_per_batch_and_rerun_does_not_duplicate(spark, edge, tmp_path):
    target = str(tmp_path / "out")
    first = reports.run_all_reports(spark, edge, target, BATCH).collect()
    assert dict((r.report, r.row_count) for r in first) == {
        "report_average_score": 1, "report_employment_status": 4,
        "report_score_distribution": 14, "report_bank_enrichment": 8,
    }
    again = reports.run_all_reports(spark, edge, target, BATCH).collect()
    assert sorted(again) == sorted(first)
    later = datetime(2024, 5, 7, tzinfo=timezone.utc)
    reports.run_all_reports(spark, edge, target, later)
    folder = os.path.join(target, "report_score_distribution")
    batches = sorted(os.listdir(folder))
    assert [b for b in batches if b.startswith("batch=")] == [
        "batch=20240506T070809123000Z", "batch=20240507T000000000000Z"]
    written = spark.read.option("header", True).csv(folder)
    assert written.count() == 28
    per_batch = written.groupBy("batch").count().collect()
    assert all(r["count"] == 14 for r in per_batch)
    one_file = [f for f in os.listdir(os.path.join(folder, batches[0])) if f.endswith(".csv")]
    assert len(one_file) == 1
    header = open(os.path.join(folder, batches[0], one_file[0])).readline().strip()
    assert header == "batch_timestamp,bin_name,measure,measure_label"


def test_report_columns_follow_the_declared_layouts(spark, edge, tmp_path):
    t = str(tmp_path)
    assert reports.report_average_score(spark, edge, t, BATCH).columns == [
        "batch_timestamp", "average_credit_score"]
    assert reports.report_employment_status(spark, edge, t, BATCH).columns == [
        "batch_timestamp", "employment_status", "user_count"]
    assert reports.report_score_distribution(spark, edge, t, BATCH).columns == [
        "batch_timestamp", "bin_name", "measure", "measure_label"]
    assert reports.report_bank_enrichment(spark, edge, t, BATCH).columns == [
        "batch_timestamp", "user_uuid", "employment_status", "bank_name",
        "number_of_active_bank_accounts", "total_outstanding_balance"]


def test_empty_input_gives_null_mean_and_zero_bands(spark, tmp_path):
    src = write_source(spark, str(tmp_path / "empty"), [], [])
    t = str(tmp_path / "out")
    avg = reports.report_average_score(spark, src, t, BATCH).collect()
    assert len(avg) == 1 and avg[0].average_credit_score is None
    dist = reports.report_score_distribution(spark, src, t, BATCH).collect()
    assert len(dist) == 14 and all(r.measure == 0 for r in dist)


def test_reports_on_dirty_tables_match_their_parts(spark, data_dir, tmp_path):
    """On the dirty copy, the distribution equals the band counts of latest score rows."""
    from scoreline.plans import analytics, extracts
    from scoreline.functions.scores import band_index, score_band_value

    src = f"{data_dir}/odd"
    dist = {r.bin_name: r.measure for r in reports.report_score_distribution(spark, src, str(tmp_path), BATCH).collect()}
    latest = extracts.latest_score_rows(spark, src).where(F.col("user_uuid").isNotNull())
    banded = latest.select(band_index(score_band_value("score")).alias("k")).where("k is not null")
    assert sum(dist.values()) == banded.count()
    all_history = {r.bin_name: r.measure for r in analytics.score_bin_counts_all_history(spark, src).collect()}
    assert all(all_history[k] >= dist[k] for k in dist)


def test_mean_leaves_out_unreadable_scores(spark, tmp_path):
    """Made-up reports: several blocks count one by one, text that is no number doesn't count."""
    from tests.fixtures import _report

    rows = [
        _report("a", "u", "2024-01-05", ["640", "N/A"], "1", "1"),
        _report("b", "v", "2024-02-07", ["415.5", "", "310"], "1", "1"),
        _report("c", "w", "2023-11-30", [], "1", "1"),
    ]
    src = write_source(spark, str(tmp_path / "src"), [], rows)
    got = reports.report_average_score(spark, src, str(tmp_path / "out"), BATCH).first()
    assert got.average_credit_score == pytest.approx((640 + 415.5 + 310) / 3)


def test_runs_a_microsecond_apart_are_two_batches(spark, edge, tmp_path):
    from datetime import timedelta

    from scoreline import schemas
    from scoreline.sources.report_sink import read_report_csv

    first = BATCH.replace(microsecond=123456)
    for time in (first, first + timedelta(microseconds=1)):
        got = reports.report_average_score(spark, edge, str(tmp_path), time).first()
        assert got.batch_timestamp == _naive(time)
    back = read_report_csv(spark, os.path.join(str(tmp_path), "report_average_score"), schemas.AVERAGE_SCORE_REPORT)
    assert sorted(r.batch_timestamp for r in back.collect()) == [_naive(first), _naive(first + timedelta(microseconds=1))]


def test_three_accounts_give_three_statuses_one_unknown(spark, tmp_path):
    from tests.fixtures import _account

    src = write_source(spark, str(tmp_path / "src"), [
        _account("u1", "FT_EMPLOYED", "B"), _account("u2", "UNEMPLOYED", "B"), _account("u3", None, "B"),
    ], [])
    rows = reports.report_employment_status(spark, src, str(tmp_path / "out"), BATCH).collect()
    assert len(rows) == 3
    assert [r.employment_status for r in rows].count("Unknown") == 1


def test_totals_reconcile_on_clean_data(spark, tmp_path):
    """With one status per user and one readable latest score per user, both totals reconcile."""
    from scoreline.plans import quality
    from tests.fixtures import _account, _report

    accounts = [_account(f"u{i}", ["FT_EMPLOYED", "STUDENT", None][i % 3], "B") for i in range(30)]
    reps = [_report(f"r{i}-{t}", f"u{i}", f"2021-0{t}", [str((i * 37 + t) % 701)], "1", "1")
            for i in range(30) for t in (1, 2)]
    src = write_source(spark, str(tmp_path / "src"), accounts, reps)
    for job in (quality.reconcile_score_distribution, quality.reconcile_employment_status):
        row = job(spark, src).first()
        assert row.ok and row.expected == row.actual == 30
    cover = quality.enrichment_key_coverage(spark, src).first()
    assert cover.ok and cover.account_users == cover.report_users == 30


REPORT_SQL = {
    "report_average_score": (reports.report_average_score, reports.AVERAGE_SCORE_REPORT_SQL),
    "report_employment_status": (reports.report_employment_status, reports.EMPLOYMENT_STATUS_REPORT_SQL),
    "report_score_distribution": (reports.report_score_distribution, reports.SCORE_DISTRIBUTION_REPORT_SQL),
    "report_bank_enrichment": (reports.report_bank_enrichment, reports.BANK_ENRICHMENT_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_its_sql_and_carries_the_batch_time(spark, data_dir, tmp_path, name, folder):
    from tests.compare import assert_same_rows, duck

    job, sql = REPORT_SQL[name]
    source = f"{data_dir}/{folder}"
    report = job(spark, source, str(tmp_path), BATCH)
    assert {r[0] for r in report.select("batch_timestamp").distinct().collect()} == {_naive(BATCH)}
    assert_same_rows(report.drop("batch_timestamp"), duck(source), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_all_reports_counts_match_the_sql(spark, data_dir, tmp_path, folder):
    from tests.compare import duck

    source = f"{data_dir}/{folder}"
    con = duck(source)
    counts = {r.report: r.row_count for r in reports.run_all_reports(spark, source, str(tmp_path), BATCH).collect()}
    assert counts == {
        name: con.execute(f"SELECT count(*) FROM ({sql})").fetchall()[0][0] for name, (_, sql) in REPORT_SQL.items()
    }


def test_command_line_runs_all_reports(spark, edge, tmp_path, capsys):
    from scoreline.__main__ import main

    target = str(tmp_path / "cli")
    assert main(["run_all_reports", "--source", edge, "--target", target,
                 "--batch-timestamp", "2024-05-06T07:08:09+00:00"]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert printed == {"report_average_score": "1", "report_employment_status": "4",
                       "report_score_distribution": "14", "report_bank_enrichment": "8"}
    assert sorted(os.listdir(target)) == sorted(printed)


def test_written_reports_read_back_with_their_layouts(spark, data_dir, tmp_path):
    from scoreline import schemas
    from scoreline.sources import read_report_csv

    src = f"{data_dir}/sf0.01"
    target = str(tmp_path)
    computed = reports.report_score_distribution(spark, src, target, BATCH)
    back = read_report_csv(spark, os.path.join(target, "report_score_distribution"), schemas.SCORE_DISTRIBUTION_REPORT)
    assert back.columns == computed.columns + ["batch"]
    assert sorted(back.drop("batch").collect()) == sorted(computed.collect())
    assert {r.batch for r in back.select("batch").distinct().collect()} == {"20240506T070809123000Z"}


def test_csv_keeps_padded_and_cased_statuses_apart(spark, tmp_path):
    from scoreline import schemas
    from scoreline.sources import read_report_csv
    from tests.fixtures import _account

    src = write_source(spark, str(tmp_path / "src"), [
        _account("u1", "FT_EMPLOYED", "B"), _account("u2", " FT_EMPLOYED ", "B"), _account("u3", "ft_employed", "B"),
    ], [])
    target = str(tmp_path / "out")
    reports.report_employment_status(spark, src, target, BATCH)
    back = read_report_csv(spark, os.path.join(target, "report_employment_status"), schemas.EMPLOYMENT_STATUS_REPORT)
    assert sorted(r.employment_status for r in back.collect()) == [" FT_EMPLOYED ", "FT_EMPLOYED", "ft_employed"]


def test_bank_enrichment_on_the_hot_key_path_matches_sql(spark, data_dir, tmp_path, monkeypatch):
    from scoreline.operators import skew
    from tests.compare import assert_same_rows, duck

    monkeypatch.setattr(skew, "DEFAULT_MIN_ROWS", 20)
    source = f"{data_dir}/sf0.01"
    from scoreline.sources import tables

    report = reports.bank_enrichment_report(
        tables.accounts(spark, source), tables.credit_reports(spark, source), BATCH
    )
    assert_same_rows(report.drop("batch_timestamp"), duck(source), reports.BANK_ENRICHMENT_REPORT_SQL)


def test_reports_read_delivered_documents_alike(spark, data_dir, tmp_path):
    """The same reports come out of the stored tables and of their delivered JSON form."""
    from pyspark.sql import functions as F

    source = f"{data_dir}/odd"
    docs = str(tmp_path / "docs")
    spark.read.parquet(f"{source}/accounts.parquet").write.json(f"{docs}/accounts")
    raw = spark.read.parquet(f"{source}/credit_reports.parquet")
    delivered = raw.select(
        F.col("report_id").alias("report-id"), F.col("user_uuid").alias("user-uuid"),
        F.col("pulled_timestamp").alias("pulled-timestamp"), F.col("account_id").alias("account-id"),
        F.col("bureau_id").alias("bureau-id"), F.col("client_ref").alias("client-ref"),
        F.col("report").cast(
            "struct<ScoreBlock: struct<Delphi: array<struct<ReasonCode: string, RequestID: string, "
            "Score: string, ScoreName: string, Scorecard_Identifier: string>>>, Summary: struct<"
            "Payment_Profiles: struct<CPA: struct<Bank: struct<Total_number_of_Bank_Active_accounts_: string, "
            "Total_outstanding_balance_on_Bank_active_accounts: string>>>>>"
        ).alias("report"),
        F.date_format("received_at", "yyyy").alias("y"), F.date_format("received_at", "MM").alias("m"),
        F.date_format("received_at", "dd").alias("d"),
    )
    delivered.repartition("y", "m").write.partitionBy("y", "m", "d").json(f"{docs}/reports")
    from_tables = reports.run_all_reports(spark, source, str(tmp_path / "t"), BATCH).collect()
    from_docs = reports.run_all_reports(spark, docs, str(tmp_path / "d"), BATCH, layout="documents").collect()
    assert sorted(from_docs) == sorted(from_tables)
    for name in ("report_score_distribution", "report_employment_status"):
        a = spark.read.option("header", True).csv(str(tmp_path / "t" / name)).drop("batch").collect()
        b = spark.read.option("header", True).csv(str(tmp_path / "d" / name)).drop("batch").collect()
        assert sorted(a) == sorted(b)
