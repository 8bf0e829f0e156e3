"""DuckDB expression fragments for the expected-result SQL kept beside each job.

The expected-result SQL states what a job returns over the same tables, registered
as views under their table names; the tests run both and compare. The
fragments mirror the column functions in ``scoreline.functions``.
"""

from __future__ import annotations


def trim_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def score_number(x: str) -> str:
    t = trim_ws(x)
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def band_value(x: str) -> str:
    pattern = "'^([+-]?[0-9]+)([.][0-9]+)?$'"
    return (
        f"CASE WHEN regexp_matches({x}, {pattern}) "
        f"THEN TRY_CAST(regexp_extract({x}, {pattern}, 1) AS BIGINT) END"
    )


def band_index(v: str) -> str:
    return f"CASE WHEN {v} BETWEEN 0 AND 700 THEN greatest(CAST(ceil({v} / 50.0) AS INTEGER) - 1, 0) END"


def band_label(k: str) -> str:
    return f"printf('%03d-%03d', CASE WHEN {k} = 0 THEN 0 ELSE {k} * 50 + 1 END, {k} * 50 + 50)"


def band_of_value(v: str) -> str:
    return f"CASE WHEN {v} IS NULL THEN NULL ELSE coalesce({band_label(band_index(v))}, 'out_of_range') END"


def normalise_bank(x: str) -> str:
    n = f"upper({trim_ws(x)})"
    return f"CASE WHEN {n} IS NULL OR {n} = '' THEN 'UNKNOWN' ELSE {n} END"


BINS = (
    "bins AS (SELECT CAST(range AS INTEGER) AS k, "
    + band_label("CAST(range AS INTEGER)")
    + " AS bin_name, CAST(CASE WHEN range = 0 THEN 0 ELSE range * 50 + 1 END AS INTEGER) AS min, "
    "CAST(range * 50 + 50 AS INTEGER) AS max FROM range(14))"
)

SCORE_ROWS = (
    "score_rows AS (SELECT report_id, user_uuid, pulled_timestamp, b.score AS score, "
    "b.score_name AS score_name, b.scorecard_identifier AS scorecard_identifier, "
    "b.reason_code AS reason_code, b.request_id AS request_id FROM ("
    "SELECT report_id, user_uuid, pulled_timestamp, unnest(report.score_block.delphi) AS b "
    "FROM credit_reports))"
)

BANK = "report.summary.payment_profiles.cpa.bank"

BANK_ROWS = (
    "bank_rows AS (SELECT report_id, user_uuid, pulled_timestamp, "
    f"{BANK}.total_number_of_bank_active_accounts AS active_accounts, "
    f"{BANK}.total_outstanding_balance_on_bank_active_accounts AS outstanding_balance "
    "FROM credit_reports)"
)

LATEST_SCORE_ROWS = (
    "latest_score_rows AS (SELECT s.* FROM score_rows s JOIN ("
    "SELECT user_uuid, max(pulled_timestamp) AS mx FROM score_rows GROUP BY user_uuid) m "
    "ON s.user_uuid IS NOT DISTINCT FROM m.user_uuid AND s.pulled_timestamp = m.mx)"
)

LATEST_REPORTS = (
    "latest_reports AS (SELECT r.report_id, r.user_uuid, r.pulled_timestamp, r.received_at, "
    f"r.{BANK}.total_number_of_bank_active_accounts AS active_accounts, "
    f"r.{BANK}.total_outstanding_balance_on_bank_active_accounts AS outstanding_balance, "
    "CAST(len(r.report.score_block.delphi) AS INTEGER) AS score_block_count "
    "FROM credit_reports r JOIN ("
    "SELECT user_uuid, max(pulled_timestamp) AS mx FROM credit_reports GROUP BY user_uuid) m "
    "ON r.user_uuid IS NOT DISTINCT FROM m.user_uuid AND r.pulled_timestamp = m.mx)"
)

# Current account row per uuid; ties on updatedTimestamp are broken by the
# remaining fields, greatest first, as the Spark job does.
CURRENT_PROFILES = (
    "acc AS (SELECT uuid, updatedTimestamp AS ut, account.\"user\".employmentStatus AS employment_status, "
    "account.\"user\".bankName AS bank_name, account.\"user\".residentialStatus AS residential_status, "
    "account.\"user\".salary.amount AS salary_amount, account.\"user\".salary.\"type\" AS salary_type, "
    "account.\"user\".dateOfBirth AS date_of_birth, deletedTimestamp IS NOT NULL AS is_deleted FROM accounts), "
    "cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY "
    "ut DESC NULLS LAST, employment_status DESC NULLS LAST, bank_name DESC NULLS LAST, "
    "residential_status DESC NULLS LAST, salary_amount DESC NULLS LAST, salary_type DESC NULLS LAST, "
    "date_of_birth DESC NULLS LAST, is_deleted DESC NULLS LAST) AS rn FROM acc) WHERE rn = 1)"
)

STATUS_OF = (
    "CASE WHEN cur.uuid IS NULL THEN 'No account' ELSE coalesce(cur.employment_status, 'Unknown') END"
)

BANK_OF = f"CASE WHEN cur.uuid IS NULL THEN 'NO ACCOUNT' ELSE {normalise_bank('cur.bank_name')} END"


def pulled_at(x: str) -> str:
    return (
        rf"CASE WHEN regexp_matches({x}, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}\.\d{{3}}Z$') "
        f"THEN TRY_CAST(replace(replace({x}, 'T', ' '), 'Z', '') AS TIMESTAMP) "
        rf"WHEN regexp_matches({x}, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$') "
        f"THEN TRY_CAST({x} AS TIMESTAMP) END"
    )


def pull_month(x: str) -> str:
    return rf"CASE WHEN regexp_matches({x}, '^\d{{4}}-\d{{2}}') THEN substr({x}, 1, 7) END"


def one_json_object(body: str) -> str:
    return f"(coalesce(json_valid({body}), false) AND json_type(CASE WHEN json_valid({body}) THEN {body} END) = 'OBJECT')"


def json_text(body: str, path: str) -> str:
    return f"json_extract_string({body}, '{path}')"


def json_bigint(body: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({body}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract({body}, '{path}') AS BIGINT) END"
    )


def json_array_len(body: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({body}, '{path}') = 'ARRAY' "
        f"THEN CAST(json_array_length({body}, '{path}') AS INTEGER) END"
    )


LOWER_UUID = "'^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$'"
