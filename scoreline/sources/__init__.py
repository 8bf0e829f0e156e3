"""Readers and writers: stored tables, raw JSON lines and documents, CSV reports."""

from scoreline.sources.tables import read_table, table_path
from scoreline.sources.json_docs import (
    parse_account_lines,
    parse_report_lines,
    read_account_json,
    read_report_json,
    report_json_to_stored,
)
from scoreline.sources.report_sink import read_report_csv, write_report_csv

__all__ = [
    "read_table",
    "table_path",
    "parse_account_lines",
    "parse_report_lines",
    "read_account_json",
    "read_report_json",
    "report_json_to_stored",
    "read_report_csv",
    "write_report_csv",
]
