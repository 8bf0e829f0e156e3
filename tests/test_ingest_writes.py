"""File round trips and the write side of the ingest jobs."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from scoreline import schemas
from scoreline.plans import ingest
from scoreline.sources.json_docs import read_account_json, read_report_json
from tests.compare import normalised


def test_report_json_documents_round_trip_through_the_source_keys(spark, data_dir, tmp_path):
    """Stored reports written as delivered JSON (source keys, three folder levels) read back unchanged."""
    src = spark.read.parquet(f"{data_dir}/sf0.01/credit_reports.parquet")
    raw_report = F.col("report").cast(
        "struct<ScoreBlock: struct<Delphi: array<struct<ReasonCode: string, RequestID: string, Score: string, "
        "ScoreName: string, Scorecard_Identifier: string>>>, Summary: struct<Payment_Profiles: struct<CPA: "
        "struct<Bank: struct<Total_number_of_Bank_Active_accounts_: string, "
        "Total_outstanding_balance_on_Bank_active_accounts: string>>>>>"
    )
    as_delivered = src.select(
        F.col("report_id").alias("report-id"), F.col("user_uuid").alias("user-uuid"),
        F.col("pulled_timestamp").alias("pulled-timestamp"), F.col("account_id").alias("account-id"),
        F.col("bureau_id").alias("bureau-id"), F.col("client_ref").alias("client-ref"),
        raw_report.alias("report"),
        F.date_format("received_at", "yyyy").alias("y"), F.date_format("received_at", "MM").alias("m"),
        F.date_format("received_at", "dd").alias("d"),
    )
    root = str(tmp_path / "reports")
    as_delivered.write.partitionBy("y", "m", "d").json(root)
    back = read_report_json(spark, f"{root}/*/*/*")
    cols = [c for c in schemas.CREDIT_REPORTS.fieldNames() if c != "received_at"]
    assert normalised(back.select(*cols).collect()) == normalised(src.select(*cols).collect())


def test_account_json_reader_is_permissive(spark, tmp_path):
    folder = tmp_path / "accounts"
    folder.mkdir()
    # Made-up account documents, one of them cut short.
    (folder / "a.json").write_text('{"uuid": "u1", "account": {"user": {"employmentStatus": "STUDENT"}}}\n')
    (folder / "b.json").write_text('{"uuid": "u2", "accountId": "not a number"}\n{"uuid": \n')
    rows = read_account_json(spark, str(folder)).select("uuid", "accountId", "account.user.employmentStatus")
    got = sorted(normalised(rows.collect()), key=str)
    assert got == sorted([("u1", None, "STUDENT"), ("u2", None, None), (None, None, None)], key=str)


def test_ingest_writes_documents_and_quarantine(spark, data_dir, tmp_path):
    src = f"{data_dir}/odd"
    target = str(tmp_path / "ingest")
    accepted = ingest.ingest_report_feed(spark, src, target).count()
    stored = spark.read.parquet(f"{target}/credit_reports")
    assert stored.columns == schemas.CREDIT_REPORTS.fieldNames()
    assert stored.count() == accepted
    assert stored.where(F.col("received_at").isNull()).count() == 0
    rejects = spark.read.parquet(f"{target}/quarantine/report_feed")
    total = spark.read.parquet(f"{src}/report_feed.parquet").count()
    assert accepted + rejects.count() == total
    assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= {"malformed", "invalid_key"}

    ingest.ingest_account_feed(spark, src, target)
    accounts = spark.read.parquet(f"{target}/accounts")
    assert accounts.columns == schemas.ACCOUNTS.fieldNames()


def test_upsert_twice_gives_the_same_table(spark, data_dir, tmp_path):
    src = f"{data_dir}/odd"
    table = str(tmp_path / "merged")
    first = sorted(ingest.upsert_accounts(spark, src, table).collect(), key=str)
    snapshot = sorted(spark.read.parquet(table).select("uuid", "updatedTimestamp").collect(), key=str)
    ingest.upsert_accounts(spark, src, table)
    assert sorted(spark.read.parquet(table).select("uuid", "updatedTimestamp").collect(), key=str) == snapshot
    assert len({r.uuid for r in first}) == len(first)


def test_append_new_reports_is_idempotent(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.01"
    table = str(tmp_path / "credit_reports")
    shutil.copytree(f"{src}/credit_reports.parquet", table) if os.path.isdir(
        f"{src}/credit_reports.parquet") else (os.makedirs(table), shutil.copy(
            f"{src}/credit_reports.parquet", os.path.join(table, "part-0.parquet")))
    before = spark.read.parquet(table).count()
    added = ingest.append_new_reports(spark, src, table).count()
    assert added > 0
    assert spark.read.parquet(table).count() == before + added
    assert ingest.append_new_reports(spark, src, table).count() == 0
    assert spark.read.parquet(table).count() == before + added


def test_dedupe_writes_one_row_per_report(spark, data_dir, tmp_path):
    src = f"{data_dir}/odd"
    target = str(tmp_path / "dedup")
    kept = ingest.dedupe_credit_reports(spark, src, target)
    table = spark.read.parquet(target)
    assert table.columns == schemas.CREDIT_REPORTS.fieldNames()
    assert table.count() == table.select("report_id").distinct().count() == kept.count()
    raw = spark.read.parquet(f"{src}/credit_reports.parquet").count()
    assert kept.agg(F.sum("copies")).first()[0] == raw


def test_month_partitions_are_replaced_on_rerun(spark, data_dir, tmp_path):
    src = f"{data_dir}/odd"
    target = str(tmp_path / "by_month")
    summary = ingest.partition_reports_by_month(spark, src, target).collect()
    ingest.partition_reports_by_month(spark, src, target)
    written = spark.read.parquet(target)
    raw = spark.read.parquet(f"{src}/credit_reports.parquet").count()
    assert written.count() == raw == sum(r.rows for r in summary)
    per_month = {r.month: r["count"] for r in written.groupBy("month").count().collect()}
    assert per_month == {r.month: r.rows for r in summary}
    assert "unknown" in per_month


def test_jobs_without_a_target_write_to_a_folder_of_their_own(spark, data_dir, tmp_path):
    source = f"{data_dir}/odd"
    written = {
        "ingest_account_feed": ["accounts", "quarantine/account_feed"],
        "ingest_report_feed": ["credit_reports", "quarantine/report_feed"],
        "upsert_accounts": ["."],
        "append_new_reports": ["reports", "quarantine"],
        "dedupe_credit_reports": ["."],
    }
    spark.conf.set("spark.scoreline.output.dir", str(tmp_path))
    try:
        for name, parts in written.items():
            n = getattr(ingest, name)(spark, source).count()
            assert getattr(ingest, name)(spark, source).count() == n
            folders = list(tmp_path.glob(f"{name}-*"))
            assert len(folders) == 2
            for folder in folders:
                assert spark.read.parquet(str(folder / parts[0])).count() == n
                assert all(spark.read.parquet(str(folder / part)).count() > 0 for part in parts)
    finally:
        spark.conf.unset("spark.scoreline.output.dir")


def test_only_one_strict_json_object_with_a_text_user_is_accepted(spark):
    """The lines are made up for the test."""
    from datetime import datetime

    report = '"report-id":"0a000000-0000-4000-8000-000000000001"'
    lines = {
        f'{{{report},"user-uuid":"u"}}': None,
        f'{{{report},"user-uuid":12345}}': "invalid_key",
        f'{{{report},"user-uuid":true}}': "invalid_key",
        f'{{{report},"user-uuid":{{"x":1}}}}': "invalid_key",
        f'{{{report},"user-uuid":""}}': "invalid_key",
        f'{{{report}}}': "invalid_key",
        "{'a':1}": "malformed",
        '{"a":1}],[{"b":2}': "malformed",
        '{"a":1} x}': "malformed",
        "": "malformed",
    }
    feed = spark.createDataFrame(
        [(i, "f", datetime(2024, 1, 1), line) for i, line in enumerate(lines)],
        "feed_offset long, file_path string, landed_at timestamp, body string",
    )
    assert {r.body: r.reason for r in ingest.parsed_report_feed(feed).collect()} == lines


def test_keys_in_another_case_are_found_when_the_layout_is_inferred(spark, tmp_path):
    from scoreline.sources.json_docs import read_json_inferred

    (tmp_path / "one.json").write_text('{"Report-ID": "r1", "report": {"scoreblock": {"delphi": [{"score": "5"}]}}}')
    row = read_json_inferred(spark, str(tmp_path)).select("`report-id`", "report.ScoreBlock.Delphi.Score").first()
    assert tuple(row) == ("r1", ["5"])
