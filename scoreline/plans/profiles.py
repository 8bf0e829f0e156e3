"""Per-user attributes taken from each user's current account version.

The current version is a row with the greatest ``updatedTimestamp`` (null
lowest). Analyses that split report figures by account attributes first
reduce the reports to one row per user (or per user and band), then join
those to the profiles below, which also hold one row per user: neither side
of the join carries a heavy user's full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.text import normalise_bank
from scoreline.plans.extracts import current_account_rows

NO_ACCOUNT_STATUS = "No account"
NO_ACCOUNT_BANK = "NO ACCOUNT"


PROFILE_FIELDS = {
    "employment_status": "account.user.employmentStatus",
    "bank_name": "account.user.bankName",
    "residential_status": "account.user.residentialStatus",
    "salary_amount": "account.user.salary.amount",
    "salary_type": "account.user.salary.type",
    "date_of_birth": "account.user.dateOfBirth",
    "is_deleted": None,
}


def current_profiles(accounts: DataFrame, through: str | None = None) -> DataFrame:
    """One row per uuid: the current version's user attributes, as stored.

    Among equally new versions the attributes decide, compared in the order
    of ``PROFILE_FIELDS``. ``through`` names the last attribute a caller needs;
    only that prefix is carried through the aggregate, which picks the same
    values for it as the full comparison would.
    """
    names = list(PROFILE_FIELDS)
    if through is not None:
        names = names[: names.index(through) + 1]
    chosen = {
        name: (F.col("deletedTimestamp").isNotNull() if name == "is_deleted" else PROFILE_FIELDS[name])
        for name in names
    }
    return current_account_rows(accounts, chosen)


def with_status(per_user: DataFrame, accounts: DataFrame, user_col: str = "user_uuid") -> DataFrame:
    """Attach ``employment_status``: current status, 'Unknown' if null, 'No account' if none."""
    profiles = current_profiles(accounts, through="employment_status").select(
        F.col("uuid").alias(user_col),
        F.coalesce(F.col("employment_status"), F.lit("Unknown")).alias("_status"),
    )
    joined = per_user.join(profiles, user_col, "left")
    return joined.withColumn(
        "employment_status", F.coalesce(F.col("_status"), F.lit(NO_ACCOUNT_STATUS))
    ).drop("_status")


def with_bank(per_user: DataFrame, accounts: DataFrame, user_col: str = "user_uuid") -> DataFrame:
    """Attach normalised ``bank_name``: 'UNKNOWN' if null or blank, 'NO ACCOUNT' if none."""
    profiles = current_profiles(accounts, through="bank_name").select(
        F.col("uuid").alias(user_col), normalise_bank("bank_name").alias("_bank")
    )
    joined = per_user.join(profiles, user_col, "left")
    return joined.withColumn(
        "bank_name", F.coalesce(F.col("_bank"), F.lit(NO_ACCOUNT_BANK))
    ).drop("_bank")
