"""scoreline: account and credit-report analytics on Spark.

The package reads nested account documents and credit-report documents,
flattens them, picks each user's latest report, and produces the reports and
analyses built on that: average scores, score-band histograms, employment and
bank breakdowns, enrichment of accounts with bank data, feed ingestion with
quarantine, upserts, streaming variants and data-quality checks.

Every job is a DataFrame plan made of built-in Spark expressions; see
``scoreline.plans`` for the jobs and ``scoreline.operators`` for the reusable
building blocks.
"""

__all__ = ["schemas", "session"]
