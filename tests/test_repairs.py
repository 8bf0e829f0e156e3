"""What the repair and history jobs write. Ids and figures are made up for the tests."""

from __future__ import annotations

from scoreline.plans import histories, repairs
from tests.fixtures import _account, _report, write_source


def test_a_second_erasure_finds_nothing(spark, sf001, tmp_path):
    before = spark.read.parquet(f"{sf001}/credit_reports.parquet").count()
    first = repairs.erase_deleted_users(spark, sf001, str(tmp_path / "first"))
    erased = sum(r.report_rows for r in first.collect())
    assert erased > 0
    assert spark.read.parquet(str(tmp_path / "first/credit_reports.parquet")).count() == before - erased
    assert repairs.erase_deleted_users(spark, str(tmp_path / "first"), str(tmp_path / "second")).count() == 0


def test_recovered_owners_are_stored_and_conflicts_set_aside(spark, tmp_path):
    accounts = [_account("a", None, None) | {"accountId": 7}, _account("b", None, None) | {"accountId": 8},
                _account("c", None, None) | {"accountId": 9}, _account("a", None, None) | {"accountId": 9}]
    reports = [_report(i, user, "1", ["5"], "1", "1") | {"account_id": number} for i, user, number in (
        ("lost", None, " 7 "), ("lost", None, " 7 "), ("shared", None, "9"), ("wrong", "a", "8"), ("right", "a", "9"), ("free", "a", "x"))]
    source = write_source(spark, str(tmp_path / "source"), accounts, reports)
    done = {r.report_id: (r.owner_uuid, r.outcome) for r in repairs.repair_report_owners(spark, source, str(tmp_path / "out")).collect()}
    assert done == {"lost": ("a", "recovered"), "shared": (None, "unresolved"), "wrong": (None, "conflict")}
    stored = spark.read.parquet(str(tmp_path / "out/credit_reports")).select("report_id", "user_uuid").collect()
    assert sorted((r.report_id, r.user_uuid or "") for r in stored) == [
        ("free", "a"), ("lost", "a"), ("lost", "a"), ("right", "a"), ("shared", "")]
    assert [r.report_id for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()] == ["wrong"]


def test_a_repeated_backfill_replaces_its_months(spark, sf0001, tmp_path):
    for _ in range(2):
        history = histories.backfill_score_distribution(spark, sf0001, str(tmp_path / "history"))
    written = spark.read.option("header", True).csv(str(tmp_path / "history"))
    assert written.count() == history.count() == 14 * history.select("month").distinct().count()


def test_reports_a_day_apart_pair_up_to_the_same_time_of_day(spark, tmp_path):
    times = {"r1": ("x", "2020-01-01T10:00:00.000Z", "100"), "r2": ("y", "2020-01-02T10:00:00.000Z", "110"),
             "r3": ("y", "2020-01-02T10:00:00.001Z", "500"), "r4": ("x", "2020-01-05T00:00:00.000Z", "9")}
    reports = [_report(i, "u", t, [s], "1", "1") | {"bureau_id": b} for i, (b, t, s) in times.items()]
    source = write_source(spark, str(tmp_path / "source"), [_account("u", None, None)], reports)
    assert [tuple(r) for r in histories.bureau_score_agreement(spark, source).collect()] == [("x", "y", 1, 1, -10.0, 10.0)]
