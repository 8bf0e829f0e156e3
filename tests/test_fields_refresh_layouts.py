"""Fields found in documents, the resumable refresh, account changes, clustered files and monthly user sketches."""

from __future__ import annotations

import json
import random
import shutil
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from scoreline import schemas
from scoreline.plans import approx, changes, ingest, layouts, refresh
from tests.compare import duck, normalised

TS = datetime(2024, 5, 6, 7, 8, 9, 123456, tzinfo=timezone.utc)


def copy_tables(source: str, dest, **replaced) -> str:
    """A copy of the tables in ``source``; those named get the given rows instead."""
    for name in ("accounts", "credit_reports", "account_feed", "report_feed"):
        if name in replaced:
            replaced[name].write.parquet(str(dest / f"{name}.parquet"))
        else:
            shutil.copy(f"{source}/{name}.parquet", dest / f"{name}.parquet")
    return str(dest)


# --- fields ---


def recased(value, rng: random.Random):
    if isinstance(value, dict):
        return {"".join(rng.choice((c.lower(), c.upper())) for c in k): recased(v, rng) for k, v in value.items()}
    return [recased(v, rng) for v in value] if isinstance(value, list) else value


def random_value(rng: random.Random, depth: int):
    kinds = [None, True, 3, -2.5, 10**25, "x", '{"a": 1}', "", {}, []]
    if depth and rng.random() < 0.7:
        if rng.random() < 0.6:
            return {rng.choice(["a", "A", "b.c", "é", "x-y", ""]) + str(i % 2): random_value(rng, depth - 1) for i in range(rng.randint(0, 4))}
        return [random_value(rng, depth - 1) for _ in range(rng.randint(0, 3))]
    return rng.choice(kinds)


# --- refresh ---


def test_a_stopped_refresh_goes_on_where_it_ended(spark, odd, tmp_path, monkeypatch):
    whole = normalised(refresh.refresh_reports_from_feeds(spark, odd, str(tmp_path / "whole"), TS).collect())
    target, writes = str(tmp_path / "stopped"), []
    step, write_csv = refresh.step, refresh.write_report_csv

    def stop_after(function):
        def run(*args, **options):
            before = len(list((tmp_path / "stopped").rglob("_SUCCESS")))
            result = function(*args, **options)
            if len(list((tmp_path / "stopped").rglob("_SUCCESS"))) > before:
                writes.append(args)
                raise InterruptedError
            return result

        return run

    monkeypatch.setattr(refresh, "step", stop_after(step))
    monkeypatch.setattr(refresh, "write_report_csv", stop_after(write_csv))
    for _ in range(9):  # each run gets one step further
        with pytest.raises(InterruptedError):
            refresh.refresh_reports_from_feeds(spark, odd, target, TS)
    assert normalised(refresh.refresh_reports_from_feeds(spark, odd, target, TS).collect()) == whole
    assert len(writes) == 9
    for name in ("accounts", "credit_reports", "quarantine/account_feed", "quarantine/report_feed"):
        once, again = (spark.read.parquet(str(next((tmp_path / side).iterdir()) / name)).count() for side in ("whole", "stopped"))
        assert once == again > 0


def test_empty_feeds_change_no_figure(spark, odd, tmp_path):
    none = spark.createDataFrame([], schemas.FEED)
    source = copy_tables(odd, tmp_path, account_feed=none, report_feed=none)
    rows = refresh.refresh_reports_from_feeds(spark, source, str(tmp_path / "out"), TS).collect()
    assert len(rows) > 20 and all(r.change == 0 for r in rows)
    assert changes.account_table_changes(spark, source).collect() == []


# --- account changes ---


def leaves(value: dict, path: str = "") -> dict:
    found = {}
    for name, inner in value.items():
        found |= leaves(inner, f"{path}{name}.") if isinstance(inner, dict) else {path + name: inner}
    return {k: v for k, v in found.items() if v is not None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_account_changes_equal_a_plain_comparison(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    stored = [r.asDict(True) for r in spark.read.parquet(f"{source}/accounts.parquet").collect()]
    accepted = ingest.accepted_account_documents(spark.read.parquet(f"{source}/account_feed.parquet")).drop("landed_at")
    newest: dict = {}
    for r in accepted.collect():
        document = r.asDict(True)
        offset = document.pop("feed_offset")
        newest[r.uuid] = max(newest.get(r.uuid, (-1, -1, None)), (r.updatedTimestamp, offset, document), key=lambda x: x[:2])
    expected = []
    for uuid, (updated, _, new) in newest.items():
        versions = [d for d in stored if d["uuid"] == uuid]
        latest = max((d["updatedTimestamp"] or -1 for d in versions), default=-1)
        if updated < latest:
            continue
        old = [d for d in versions if (d["updatedTimestamp"] or -1) == latest]
        there, live = bool(old) and all(d["deletedTimestamp"] is None for d in old), new["deletedTimestamp"] is None
        a, olds = leaves(new), [leaves(d) for d in old]
        differ = sorted(k for k in {*a, *(k for o in olds for k in o)} if all(a.get(k) != o.get(k) for o in olds))
        if live and there and differ:
            expected.append((uuid, "changed", differ))
        elif live != there:
            expected.append((uuid, "added" if live else "removed", []))
    found = [(r.uuid, r.change, list(r.fields)) for r in changes.account_table_changes(spark, source).collect()]
    assert sorted(found) == sorted(expected) and {c for _, c, _ in found} >= {"added", "changed"}


# --- files clustered for lookups ---


def test_lookups_read_few_files(spark, data_dir, tmp_path):
    source, target = f"{data_dir}/sf0.01", str(tmp_path / "clustered")
    layouts.cluster_reports_for_lookup(spark, source, target).collect()
    files = layouts.cluster_reports_for_lookup(spark, source, target).collect()  # replaces the first
    reports = spark.read.parquet(f"{source}/credit_reports.parquet")
    assert sorted(map(str, spark.read.parquet(target).collect())) == sorted(map(str, reports.select(*schemas.CREDIT_REPORTS.fieldNames()).collect()))
    total = reports.count()
    assert sum(f.rows for f in files) == total
    users = reports.where("user_uuid is not null").groupBy("user_uuid").count().where(f"count < {total / 100}").collect()
    days = reports.select(F.substring("pulled_timestamp", 1, 10).alias("day")).dropna().groupBy("day").count().where(f"count < {total / 100}").collect()
    assert users and days
    for row in users:
        assert sum(f.rows for f in files if f.least_user and f.least_user <= row.user_uuid <= f.greatest_user) <= 0.3 * total
    for row in days:
        assert sum(f.rows for f in files if f.least_pull and f.least_pull[:10] <= row.day <= f.greatest_pull[:10]) <= 0.3 * total


# --- sketches ---


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_users_of_any_span_come_from_monthly_sketches(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    rows = duck(source).execute("""
        SELECT DISTINCT CASE WHEN a.uuid IS NULL THEN 'No account' ELSE coalesce(a.account."user".employmentStatus, 'Unknown') END,
               substr(r.pulled_timestamp, 1, 7), r.user_uuid
        FROM credit_reports r LEFT JOIN accounts a ON a.uuid = r.user_uuid
        WHERE r.user_uuid IS NOT NULL AND regexp_matches(r.pulled_timestamp, '^[0-9]{4}-[0-9]{2}')""").fetchall()
    months: dict = defaultdict(lambda: defaultdict(set))
    for status, month, user in rows:
        months[status][month].add(user)
    found = {tuple(r)[:3]: (r.active_users, r.returning_users) for r in approx.approx_active_users_by_period(spark, source).collect()}
    expected = {
        (status, a, b): (len(set().union(*(u for m, u in users.items() if a <= m <= b))), len(users[a] & users[b]))
        for status, users in months.items() for a in users for b in users if a <= b
    }
    assert found == expected  # sketches of so few users are exact


def test_small_groups_are_counted_within_ten_users(spark, odd, tmp_path):
    users = spark.range(300 * 950).select(
        F.sha2(F.col("id").cast("string"), 256).alias("uuid"),
        F.struct(F.struct((F.col("id") % 300).cast("string").alias("employmentStatus")).alias("user")).alias("account"),
    )
    users.write.parquet(str(tmp_path / "accounts.parquet"))
    found = approx.approx_users_by_status(spark, str(tmp_path)).collect()
    assert len(found) == 300 and all(abs(r.user_count - 950) <= 10 for r in found)
