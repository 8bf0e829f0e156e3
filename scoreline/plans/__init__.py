"""Jobs: each is a function of ``(spark, source, ...)`` returning a DataFrame.

``source`` is a folder holding the stored tables (``accounts``,
``credit_reports``, ``account_feed``, ``report_feed``) as Parquet. The
DataFrame-to-DataFrame steps each job is made of are public too, so callers
can run them on their own inputs.
"""
