"""Models over users: a score-band classifier and risk segments.

Both train with Spark ML on one row per user, built by the same reductions
the reports use (latest scores per user, current account per user), so the
training table grows with the number of users, not with report history.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.scores import band_of_value, score_number
from scoreline.functions.text import normalise_bank, normalise_status, strip_ws
from scoreline.plans.analytics import SIGNED_DECIMAL, UNSIGNED_INTEGER
from scoreline.plans.extracts import latest_reports_of, latest_score_rows_of
from scoreline.plans.profiles import current_profiles
from scoreline.session import checkpoint_dir
from scoreline.sources import tables

CATEGORICAL = ["status_f", "residence_f", "salary_type_f", "bank_f"]
NUMERIC = ["salary_log", "birth_year", "has_salary"]
SEED = 7
HASHED_FEATURES = 1024
#: Least drop in Gini impurity for a split; chance gives less on any sizeable number of users.
MIN_GAIN = 0.01


def _latest_mean_scores(reports: DataFrame) -> DataFrame:
    latest = latest_score_rows_of(reports).where(F.col("user_uuid").isNotNull())
    values = latest.select("user_uuid", score_number("score").alias("v")).where(F.col("v").isNotNull())
    return values.groupBy("user_uuid").agg(F.avg("v").alias("latest_score"))


def user_features(accounts: DataFrame) -> DataFrame:
    """One row per uuid of its current account's attributes, as model features."""
    p = current_profiles(accounts)
    year = F.substring("date_of_birth", 1, 4).try_cast("int")
    return p.select(
        F.col("uuid").alias("user_uuid"),
        F.coalesce(normalise_status("employment_status"), F.lit("UNKNOWN")).alias("status_f"),
        F.coalesce(F.upper(strip_ws("residential_status")), F.lit("UNKNOWN")).alias("residence_f"),
        F.coalesce(F.upper(strip_ws("salary_type")), F.lit("UNKNOWN")).alias("salary_type_f"),
        normalise_bank("bank_name").alias("bank_f"),
        F.log1p(F.greatest(F.coalesce(F.col("salary_amount"), F.lit(0)), F.lit(0)).cast("double")).alias(
            "salary_log"
        ),
        F.when((year >= 1900) & (year <= 2100), year).otherwise(F.lit(0)).cast("double").alias("birth_year"),
        F.col("salary_amount").isNotNull().cast("double").alias("has_salary"),
    )


def score_band_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Predict the band of each held-out user's latest score from account attributes.

    Users whose uuid ends in '0' or '1' are held out; a decision tree learns from
    the others. It splits only where that tells clearly more about the band
    (``MIN_GAIN``), so attributes without bearing leave it at the most common band.
    Names are hashed into a fixed number of features.
    """
    checkpoint_dir(spark)
    scores = _latest_mean_scores(tables.credit_reports(spark, source))
    users = user_features(tables.accounts(spark, source)).join(scores, "user_uuid")
    encoded = (
        FeatureHasher(inputCols=CATEGORICAL + NUMERIC, outputCol="features", numFeatures=HASHED_FEATURES)
        .transform(users)
        .select(
            "user_uuid",
            band_of_value("latest_score").alias("actual_band"),
            "features",
            F.substring("user_uuid", -1, 1).isin("0", "1").alias("_held_out"),
        )
        .checkpoint(eager=True)
    )
    test = encoded.where("_held_out")
    labels = StringIndexer(inputCol="actual_band", outputCol="label", handleInvalid="skip").fit(encoded.where("not _held_out"))
    if not labels.labels:
        return test.select("user_uuid", "actual_band", F.lit(None).cast("string").alias("predicted_band"))
    tree = DecisionTreeClassifier(maxDepth=8, minInstancesPerNode=20, minInfoGain=MIN_GAIN, seed=SEED)
    model = tree.fit(labels.transform(encoded.where("not _held_out")))
    bands = F.array(*[F.lit(band) for band in labels.labels])
    return model.transform(test).select(
        "user_uuid", "actual_band", F.get(bands, F.col("prediction").cast("int")).alias("predicted_band")
    )


def user_risk_segments(spark: SparkSession, source: str, k: int = 4) -> DataFrame:
    """K-means segments of users by latest score, active bank accounts and balance.

    Per user: mean numeric latest score, and the means of the readable active
    account counts and balances of the latest reports. Users lacking any of
    the three are left out. Features are standardised before clustering. The
    current employment status is added to describe the segments.
    """
    reports = tables.credit_reports(spark, source)
    scores = _latest_mean_scores(reports)
    latest = latest_reports_of(reports).where(F.col("user_uuid").isNotNull())
    active = strip_ws("active_accounts")
    balance = strip_ws("outstanding_balance")
    bank = latest.select(
        "user_uuid",
        F.when(active.rlike(UNSIGNED_INTEGER), active.try_cast("double")).alias("a"),
        F.when(balance.rlike(SIGNED_DECIMAL), balance.try_cast("double")).alias("b"),
    ).groupBy("user_uuid").agg(
        F.avg("a").alias("active_accounts"), F.avg("b").alias("outstanding_balance")
    )
    users = scores.join(bank, "user_uuid").dropna(
        subset=["latest_score", "active_accounts", "outstanding_balance"]
    )
    status = user_features(tables.accounts(spark, source)).select("user_uuid", F.col("status_f").alias("employment_status"))
    checkpoint_dir(spark)
    users = users.join(status, "user_uuid", "left").checkpoint(eager=True)
    assembler = VectorAssembler(
        inputCols=["latest_score", "active_accounts", "outstanding_balance"], outputCol="raw"
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(users)
    return model.transform(users).select(
        "user_uuid", F.col("segment").cast("int"), "latest_score", "active_accounts", "outstanding_balance",
        "employment_status",
    )
