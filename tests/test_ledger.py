"""The log of report changes against a plain recomputation of every day, and in several runs."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from scoreline.functions.scores import band_index, band_label, score_band_value, score_number
from scoreline.plans import ingest, ledger, refresh
from scoreline.plans.extracts import score_rows

START = date(1970, 1, 1)


def plain_ledger(spark, source: str) -> dict:
    """(day, report, item): (added, withdrawn, value), from the contributions of each day's whole tables."""
    table = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in ("accounts", "credit_reports", "account_feed", "report_feed")}

    def versions(documents, feed: int):
        offset = F.col("feed_offset") if feed else F.lit(-1)
        landed = F.col("landed_at") if feed else F.lit(None)
        rows = documents.select("uuid", "updatedTimestamp", offset, "deletedTimestamp", "account.user.employmentStatus", landed).collect()
        return [
            (r[5].date() if feed else START, r[0], (r[1] or -1, feed, r[2], r[3] or -1, r[4] is not None, r[4] or ""), r[3] is None, r[4] or "Unknown")
            for r in rows
        ]

    accounts = versions(table["accounts"], 0) + versions(ingest.accepted_account_documents(table["account_feed"]), 1)
    fresh = ingest.new_report_documents(table["credit_reports"], ingest.accepted_report_documents(table["report_feed"]))
    scores = []
    for reports, feed in ((table["credit_reports"], False), (fresh, True)):
        days = {r.report_id: r.landed_at.date() for r in reports.select("report_id", "landed_at").collect()} if feed else {}
        band = band_label(band_index(score_band_value("score")))
        rows = score_rows(reports).select("report_id", "user_uuid", "pulled_timestamp", band, score_number("score")).collect()
        scores += [(days.get(r[0], START), number, *r) for number, r in enumerate(rows)]

    def contributions(day: date) -> dict:
        winners = {}
        for landed, user, order, live, status in accounts:
            if landed <= day and (user not in winners or order > winners[user][0]):
                winners[user] = (order, live, status)
        known = [s for s in scores if s[0] <= day]
        latest = {}
        for _, _, _, user, pulled, _, _ in known:
            if pulled is not None:
                latest[user] = max(latest.get(user, ""), pulled)
        found = {(ledger.STATUS, status, user): 1.0 for user, (_, live, status) in winners.items() if live}
        for landed, number, _, user, pulled, band, score in known:
            if user is not None and band is not None and pulled is not None and pulled == latest[user]:
                found[ledger.BANDS, band, (landed, number)] = 1.0
            if score is not None:
                found[ledger.AVERAGE, "average", (landed, number)] = score
        return found

    result, old = {}, contributions(START)
    for day in sorted({a[0] for a in accounts} | {s[0] for s in scores} - {START}):
        if day == START:
            continue
        new = contributions(day)
        added, withdrawn = Counter(k[:2] for k in new.keys() - old.keys()), Counter(k[:2] for k in old.keys() - new.keys())
        for key in added.keys() | withdrawn.keys():
            values = [v for k, v in new.items() if k[:2] == key]
            value = sum(values) / len(values) if key[0] == ledger.AVERAGE else len(values)
            result[day, *key] = (added[key], withdrawn[key], pytest.approx(value))
        old = new
    return result


def logged(rows) -> dict:
    found = {(r.day, r.report, r.item): (r.added, r.withdrawn, r.value) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_equals_a_recomputation_of_every_day(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    assert logged(ledger.report_change_ledger(spark, source).collect()) == plain_ledger(spark, source)


def test_last_values_equal_the_refreshed_reports(spark, odd):
    rows = ledger.report_change_ledger(spark, odd).orderBy("day").collect()
    after = {(r.report, r.item): r.after for r in refresh.refresh_reports_from_feeds(spark, odd).collect()}
    for key, value in {(r.report, r.item): r.value for r in rows}.items():
        assert after.get(key, 0.0) == pytest.approx(value)


def test_days_taken_in_over_several_runs(spark, odd, tmp_path, monkeypatch):
    whole = logged(ledger.report_change_ledger(spark, odd).collect())
    target, read = str(tmp_path / "ledger"), {name: getattr(ledger.tables, name) for name in ("account_feed", "report_feed")}
    first = datetime(2021, 1, 1, tzinfo=timezone.utc)

    def arrived(days: int) -> None:
        for name, feed in read.items():
            until = F.lit(first + timedelta(days=days))
            monkeypatch.setattr(ledger.tables, name, lambda spark, source, feed=feed: feed(spark, source).where(F.col("landed_at") < until))

    arrived(0)
    assert ledger.report_change_ledger(spark, odd, target).collect() == []
    arrived(4)
    ledger.report_change_ledger(spark, odd, target)
    arrived(15)
    write = ledger.Store.write

    def stop_before_figures(store, name, day, rows):
        if name == "figures":
            raise InterruptedError
        return write(store, name, day, rows)

    monkeypatch.setattr(ledger.Store, "write", stop_before_figures)
    with pytest.raises(InterruptedError):
        ledger.report_change_ledger(spark, odd, target)
    monkeypatch.setattr(ledger.Store, "write", write)
    arrived(40)  # more days have arrived before the job runs again
    for _ in range(2):
        assert logged(ledger.report_change_ledger(spark, odd, target).collect()) == {k: (a, w, pytest.approx(v)) for k, (a, w, v) in whole.items()}
