"""Declared layouts of the inputs and the report outputs.

Documents are always read against these schemas instead of an inferred one:
inference costs a full extra pass over the input and gives a schema that
drifts with the data. Field names match case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import types as T

# --- stored account documents (the ``accounts`` table and account JSON) ----

ACCOUNT_USER_DDL = (
    "id bigint, bankName string, employmentStatus string, residentialStatus string, "
    "dateOfBirth string, name struct<lastName: string, firstName: string, format: string>, "
    "salary struct<amount: bigint, type: string, currency: string>, "
    "idDocuments array<struct<type: string, value: string>>, "
    "addressHistory array<struct<country: string, id: bigint, structured: struct<"
    "format: string, postcode: string, buildingName: string, county: string, "
    "street: string, town: string>>>"
)

ACCOUNTS_DDL = (
    "uuid string, marketId string, accountId bigint, schemaVersion string, "
    "createdTimestamp bigint, updatedTimestamp bigint, deletedTimestamp bigint, "
    f"account struct<user: struct<{ACCOUNT_USER_DDL}>, idvPassed: boolean, "
    "emails: array<struct<address: string, verified: boolean>>, "
    "phones: array<struct<type: string, number: string, countryCode: string, verified: boolean>>, "
    "tncHistory: array<struct<acceptedVersion: bigint, acceptedTimestamp: bigint>>, "
    "preferences: struct<mktgResearchInfo: boolean, mktgTips: boolean, mktgNewsFeatures: boolean, "
    "mktgCoachingEmails: boolean, mktgRtcEmails: boolean, mktgProducts: boolean>, "
    "legacy: struct<prospectId: bigint, userStatus: string, accountStatus: string, "
    "idvStatus: string, idvReason: string, blob: string, "
    "fraudStatus: struct<kbaAttempts: bigint, idvAttempts: bigint, fraudRisk: string, "
    "kbaPassed: boolean>>>"
)

# --- stored credit reports (the ``credit_reports`` table) -------------------

SCORE_BLOCK_DDL = (
    "reason_code string, request_id string, score string, score_name string, "
    "scorecard_identifier string"
)

BANK_DDL = (
    "total_number_of_bank_active_accounts string, "
    "total_outstanding_balance_on_bank_active_accounts string"
)

REPORT_BODY_DDL = (
    f"score_block struct<delphi: array<struct<{SCORE_BLOCK_DDL}>>>, "
    f"summary struct<payment_profiles: struct<cpa: struct<bank: struct<{BANK_DDL}>>>>"
)

REPORT_COLUMNS_DDL = (
    "report_id string, user_uuid string, pulled_timestamp string, account_id string, "
    f"bureau_id string, client_ref string, report struct<{REPORT_BODY_DDL}>"
)

CREDIT_REPORTS_DDL = REPORT_COLUMNS_DDL + ", received_at timestamp"

# --- credit reports as delivered: source keys, hyphens and case exact -------
# The fields stand one to one, in the same order, for the stored columns
# above, so a positional struct cast converts one layout into the other.

REPORT_JSON_DDL = (
    "`report-id` string, `user-uuid` string, `pulled-timestamp` string, "
    "`account-id` string, `bureau-id` string, `client-ref` string, "
    "report struct<ScoreBlock: struct<Delphi: array<struct<ReasonCode: string, "
    "RequestID: string, Score: string, ScoreName: string, Scorecard_Identifier: string>>>, "
    "Summary: struct<Payment_Profiles: struct<CPA: struct<Bank: struct<"
    "Total_number_of_Bank_Active_accounts_: string, "
    "Total_outstanding_balance_on_Bank_active_accounts: string>>>>>"
)

# --- raw JSON-line drops -----------------------------------------------------

FEED_DDL = "feed_offset bigint, file_path string, landed_at timestamp, body string"


def struct_of(ddl: str) -> T.StructType:
    """Parse a column-list DDL string into a StructType (needs an active session)."""
    return T._parse_datatype_string(ddl)


_LAYOUTS = {
    "ACCOUNTS": ACCOUNTS_DDL,
    "CREDIT_REPORTS": CREDIT_REPORTS_DDL,
    "REPORT_COLUMNS": REPORT_COLUMNS_DDL,
    "REPORT_JSON": REPORT_JSON_DDL,
    "FEED": FEED_DDL,
}
_TABLES = {
    "accounts": "ACCOUNTS",
    "credit_reports": "CREDIT_REPORTS",
    "account_feed": "FEED",
    "report_feed": "FEED",
}
_parsed: dict[str, T.StructType] = {}


def __getattr__(name: str):
    # The StructTypes are parsed on first use, once a session exists, so the
    # package imports without one.
    if name in _LAYOUTS:
        if name not in _parsed:
            _parsed[name] = struct_of(_LAYOUTS[name])
        return _parsed[name]
    if name == "TABLE_SCHEMAS":
        return {table: __getattr__(layout) for table, layout in _TABLES.items()}
    raise AttributeError(name)


# --- report outputs: column order is part of each report's layout -----------

AVERAGE_SCORE_REPORT = "batch_timestamp timestamp, average_credit_score double"
EMPLOYMENT_STATUS_REPORT = "batch_timestamp timestamp, employment_status string, user_count bigint"
SCORE_DISTRIBUTION_REPORT = (
    "batch_timestamp timestamp, bin_name string, measure bigint, measure_label string"
)
BANK_ENRICHMENT_REPORT = (
    "batch_timestamp timestamp, user_uuid string, employment_status string, bank_name string, "
    "number_of_active_bank_accounts string, total_outstanding_balance string"
)
