"""Small hand-built tables in the stored layouts, written as a source folder.

All names, ids and figures are made up for the tests.
"""

from __future__ import annotations

import json
import os

from scoreline import schemas


def _report(report_id, user, pulled, scores, active, balance, received="2021-01-01T00:00:00Z"):
    blocks = None if scores is None else [{"score": s, "score_name": "made-up"} for s in scores]
    bank = {
        "total_number_of_bank_active_accounts": active,
        "total_outstanding_balance_on_bank_active_accounts": balance,
    }
    return {
        "report_id": report_id, "user_uuid": user, "pulled_timestamp": pulled,
        "report": {"score_block": {"delphi": blocks},
                   "summary": {"payment_profiles": {"cpa": {"bank": bank}}}},
        "received_at": received,
    }


def _account(uuid, status, bank, updated=1, deleted=None, residence="HOMEOWNER", docs=None, emails=None,
             created=1_600_000_000_000, salary=None):
    user = {"employmentStatus": status, "bankName": bank, "residentialStatus": residence,
            "idDocuments": [{"type": "ID", "value": d} for d in (docs or [])],
            "salary": {"amount": salary, "type": "MONTHLY", "currency": "ZAR"}}
    return {"uuid": uuid, "accountId": 1, "createdTimestamp": created, "updatedTimestamp": updated,
            "deletedTimestamp": deleted,
            "account": {"user": user, "emails": [{"address": e} for e in (emails or [])]}}


# Edge cases of the four reports: superseded reports, band edges, text order
# of pull times, ties, out-of-range and unreadable scores, reports without
# blocks, undated reports, duplicate and missing accounts, a literal 'Unknown'.
EDGE_ACCOUNTS = [
    _account("a", "FT_EMPLOYED", "BANK_1"),
    _account("b", "FT_EMPLOYED", "BANK_2"),
    _account("b", "FT_EMPLOYED", "BANK_2"),
    _account("c", None, None),
    _account("d", "Unknown", "BANK_1"),
    _account("e", "STUDENT", "BANK_2"),
    _account("f", "STUDENT", "BANK_1"),
]

EDGE_REPORTS = [
    _report("r1", "a", "1", ["700"], "1", "100"),
    _report("r2", "a", "2", ["50", "51"], "2", "200"),
    _report("r3", "b", "9", ["50.9"], "1", "007"),
    _report("r4", "b", "10", ["300"], "3", "900"),
    _report("r5", "c", "5", ["0"], "0", "0"),
    _report("r6", "c", "5", ["701"], "1", "10"),
    _report("r7", "d", "1", ["651"], "1", "50"),
    _report("r8", "d", "2", [], "4", "400"),
    _report("r9", "e", None, ["400"], "1", "1"),
    _report("r10", "z", "1", ["N/A", "700"], "9", "9"),
]


def write_source(spark, folder: str, accounts: list[dict], reports: list[dict]) -> str:
    """Write the given documents as ``accounts`` and ``credit_reports`` Parquet tables."""
    os.makedirs(folder, exist_ok=True)
    for name, docs, schema in (
        ("accounts", accounts, schemas.ACCOUNTS),
        ("credit_reports", reports, schemas.CREDIT_REPORTS),
    ):
        lines = spark.sparkContext.parallelize([json.dumps(d) for d in docs], 1)
        spark.read.schema(schema).json(lines).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
