"""Command-line entry point for the report jobs, for ``spark-submit`` or ``python -m``.

    python -m scoreline run_all_reports --source s3://bucket/credit --target s3://bucket/reports
    spark-submit --py-files scoreline.zip scoreline/__main__.py report_score_distribution --source ... --target ...

The session comes from ``SparkSession.builder.getOrCreate()``, so the master
and every other setting are given to ``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from scoreline.plans import reports
from scoreline.session import apply_recommended_conf

JOBS = {
    "run_all_reports": reports.run_all_reports,
    "report_average_score": reports.report_average_score,
    "report_employment_status": reports.report_employment_status,
    "report_score_distribution": reports.report_score_distribution,
    "report_bank_enrichment": reports.report_bank_enrichment,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scoreline", description="Write the credit-report CSV reports.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", required=True, help="folder holding the stored tables as Parquet")
    parser.add_argument("--target", required=True, help="folder receiving one sub-folder per report")
    parser.add_argument(
        "--layout", choices=["tables", "documents"], default="tables",
        help="tables: <source>/<table>.parquet; documents: <source>/accounts and <source>/reports/*/*/* JSON",
    )
    parser.add_argument(
        "--batch-timestamp", type=datetime.fromisoformat, default=None,
        help="ISO time stamped on every row (default: now); a rerun with the same time writes nothing twice",
    )
    args = parser.parse_args(argv)
    spark = apply_recommended_conf(SparkSession.builder.appName(f"scoreline-{args.job}").getOrCreate())
    result = JOBS[args.job](spark, args.source, args.target, args.batch_timestamp, args.layout)
    if args.job == "run_all_reports":
        for row in result.collect():
            print(f"{row.report}\t{row.row_count}")
    else:
        print(f"{args.job}\twritten")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
