"""CSV report output.

Each report has its own folder; every run adds one CSV file with a header in
a sub-folder named for its batch time (``batch=<yyyyMMddTHHmmssSSSSSSZ>``). A
committed batch is never written again, so re-running a batch appends
nothing, and the files of other runs are kept. Reading the report folder as CSV gives every batch,
with ``batch`` as a partition column.
"""

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

BATCH_COLUMN = "batch"
EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def batch_id(batch_timestamp: datetime) -> str:
    """Folder-safe id of a batch time, in UTC with microseconds."""
    ts = batch_timestamp.astimezone(timezone.utc)
    return ts.strftime("%Y%m%dT%H%M%S") + f"{ts.microsecond:06d}Z"


def batch_committed(spark: SparkSession, folder: str) -> bool:
    """True when a batch folder holds a completed write (its ``_SUCCESS`` marker)."""
    try:
        spark.read.text(f"{folder.rstrip('/')}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def write_report_csv(
    report: DataFrame,
    folder: str,
    batch_timestamp: datetime,
    single_file: bool = True,
) -> str:
    """Write one batch of a report as CSV with a header; return the batch folder.

    A batch that is already committed is left as it is, so repeating a run
    with the same batch time appends nothing. ``single_file`` gathers the
    batch into one part file, which suits the small reports; large row-level
    reports should pass ``False`` so the write stays parallel.
    """
    folder = f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id(batch_timestamp)}"
    if batch_committed(report.sparkSession, folder):
        return folder
    out = report.repartition(1) if single_file else report
    # Only this batch's own folder is replaced, which clears a write that
    # failed before it committed.
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", f"{EXACT_TIME}XXX")
        .option("timestampNTZFormat", EXACT_TIME)
        # Keep text exactly as computed: ' FT_EMPLOYED ' and 'FT_EMPLOYED' are different groups.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    return folder


def read_report_csv(spark: SparkSession, folder: str, layout_ddl: str) -> DataFrame:
    """Read every batch of a report folder with its declared layout, plus the ``batch`` column.

    CSV keeps no difference between an empty text and a missing one: both
    read back as null.
    """
    return (
        spark.read.schema(f"{layout_ddl}, {BATCH_COLUMN} string")
        .option("header", True)
        .option("multiLine", True)
        .option("timestampFormat", f"{EXACT_TIME}XXX")
        .option("timestampNTZFormat", EXACT_TIME)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
