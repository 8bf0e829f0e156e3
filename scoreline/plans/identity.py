"""Account users who share identity documents or e-mail addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.text import strip_ws
from scoreline.operators.graph import connected_components
from scoreline.operators.skew import lookup_join
from scoreline.sources import tables


def identity_document_pairs(accounts: DataFrame) -> DataFrame:
    """Distinct (doc_value, uuid) pairs over all identity documents with a non-empty value."""
    docs = accounts.select("uuid", F.explode("account.user.idDocuments").alias("d"))
    return (
        docs.select(F.col("d.value").alias("doc_value"), "uuid")
        .where(F.col("doc_value").isNotNull() & (F.col("doc_value") != ""))
        .distinct()
    )


def email_pairs(accounts: DataFrame) -> DataFrame:
    """Distinct (address, uuid) pairs, addresses trimmed and lower-cased, empty ones dropped."""
    mails = accounts.select("uuid", F.explode("account.emails").alias("e"))
    address = F.lower(strip_ws(F.col("e.address")))
    return mails.select(address.alias("address"), "uuid").where(
        F.col("address").isNotNull() & (F.col("address") != "")
    ).distinct()


def shared_identity_documents(spark: SparkSession, source: str) -> DataFrame:
    """Identity-document values held by two or more users, with the users sorted.

    The pairs are deduplicated before grouping, and the list of users per
    value is the result itself, so its size is set by the data, not by the
    plan.
    """
    pairs = identity_document_pairs(tables.accounts(spark, source))
    return (
        pairs.groupBy("doc_value")
        .agg(F.count(F.lit(1)).alias("users"), F.array_sort(F.collect_list("uuid")).alias("uuids"))
        .where(F.col("users") >= 2)
    )


def identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Users in clusters of two or more linked by shared documents or e-mail addresses."""
    accounts = tables.accounts(spark, source)
    links = identity_document_pairs(accounts).select(
        "uuid", F.concat(F.lit("doc:"), "doc_value").alias("value")
    ).unionByName(
        email_pairs(accounts).select("uuid", F.concat(F.lit("mail:"), "address").alias("value"))
    )
    components = connected_components(links, node="uuid", value="value")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    # One component may hold a large share of all users: look sizes up skew-safely.
    return lookup_join(components, sizes, "component", "inner").select(
        "uuid", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )


# --- expected-result SQL (DuckDB over the stored tables), compared with the job by the tests ---

SHARED_IDENTITY_DOCUMENTS_SQL = """
WITH pairs AS (SELECT DISTINCT d.value AS doc_value, uuid
               FROM (SELECT uuid, unnest(account."user".idDocuments) AS d FROM accounts)
               WHERE d.value IS NOT NULL AND d.value <> '')
SELECT doc_value, CAST(count(*) AS BIGINT) AS users, list_sort(list(uuid)) AS uuids
FROM pairs GROUP BY doc_value HAVING count(*) >= 2
"""

# Transitive closure of shared values; quadratic in a cluster's size, which is
# fine for checking and is why the job itself propagates labels instead.
IDENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE
docs AS (SELECT DISTINCT uuid, 'doc:' || d.value AS v
         FROM (SELECT uuid, unnest(account."user".idDocuments) AS d FROM accounts)
         WHERE d.value IS NOT NULL AND d.value <> ''),
mails AS (SELECT DISTINCT uuid, 'mail:' || a AS v
          FROM (SELECT uuid, lower(regexp_replace(e.address, '^\s+|\s+$', '', 'g')) AS a
                FROM (SELECT uuid, unnest(account.emails) AS e FROM accounts))
          WHERE a IS NOT NULL AND a <> ''),
pairs AS (SELECT * FROM docs UNION SELECT * FROM mails),
links AS (SELECT DISTINCT p.uuid AS x, o.uuid AS y FROM pairs p JOIN pairs o ON p.v = o.v AND p.uuid <> o.uuid),
reach(x, y) AS (SELECT x, y FROM links UNION SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x)
SELECT x AS uuid, min(y) AS cluster_id, CAST(count(DISTINCT y) AS BIGINT) AS cluster_size
FROM reach GROUP BY x
"""
