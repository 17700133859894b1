"""Reading the raw ledger export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.schema import LEDGER_COLUMNS, LEDGER_TEXT_COLUMNS, require_columns

# Text dialect shared by every CSV this package reads or writes: a header
# line, '"' quotes doubled inside quoted values, outer spaces kept, NULL
# written as \N so that an empty text reads back as empty text. A value that
# itself reads \N, \\N and so on is written with one backslash more.
CSV_OPTIONS = {
    "nullValue": "\\N",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Rows in one CSV file, about 70 MB. Values may span lines, so a file is read by one task.
CSV_FILE_ROWS = 500_000


def _each_text(frame: DataFrame, change) -> DataFrame:
    texts = [f.name for f in frame.schema.fields if isinstance(f.dataType, T.StringType)]
    return frame.withColumns({c: change(F.col(c)) for c in texts})


def escape_null_marks(frame: DataFrame) -> DataFrame:
    """Rows ready to be written as CSV: no text is left that would read back as NULL."""
    looks_null = lambda c: c.endswith("\\N") & c.rlike(r"^\\+N$")
    return _each_text(frame, lambda c: F.when(looks_null(c), F.concat(F.lit("\\"), c)).otherwise(c))


def restore_null_marks(frame: DataFrame) -> DataFrame:
    """The inverse of ``escape_null_marks``, for rows just read from CSV."""
    escaped = lambda c: c.endswith("\\N") & c.rlike(r"^\\\\+N$")
    return _each_text(frame, lambda c: F.when(escaped(c), F.substr(c, F.lit(2))).otherwise(c))


def _bind_by_name(frame: DataFrame) -> DataFrame:
    require_columns(frame.columns, LEDGER_COLUMNS)
    extras = [c for c in frame.columns if c not in LEDGER_COLUMNS]
    return frame.select(*LEDGER_COLUMNS, *extras)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The raw ledger from Parquet, declared columns first, bound by name.

    A missing declared column raises ``ValueError`` naming it.
    """
    return _bind_by_name(spark.read.parquet(path))


def read_ledger_table(spark: SparkSession, data_dir: str, name: str = "lms_loan_daily") -> DataFrame:
    """The raw ledger stored as ``<data_dir>/<name>.parquet``."""
    return read_ledger(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def read_ledger_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The raw ledger from CSV with a header, every column bound by name.

    No type is inferred, so ``'007'`` keeps its zeros, ``'6.0'`` stays text
    and outer spaces stay. Only the two timestamps are typed. Columns the
    declaration does not name come along as text. A missing declared column
    raises ``ValueError`` naming it. Quoted values may span lines, at the
    price of one task per file; turn ``multiline`` off for files without any.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
    text = restore_null_marks(reader.option("multiLine", str(multiline).lower()).csv(path))
    require_columns(text.columns, LEDGER_COLUMNS)
    typed = text.withColumns(
        {c: F.col(c).try_cast("timestamp_ntz") for c in ("snapshot_date", "extracted_at")}
    )
    return _bind_by_name(typed)


def write_ledger_csv(ledger: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write ledger rows as CSV in the package's dialect, in ``columns`` order, ``CSV_FILE_ROWS`` to a file at most."""
    columns = columns or ledger.columns
    writer = escape_null_marks(ledger.select(*columns)).write.mode("errorifexists").option("maxRecordsPerFile", CSV_FILE_ROWS)
    writer.options(**CSV_OPTIONS).csv(path)


__all__ = [
    "CSV_OPTIONS",
    "LEDGER_TEXT_COLUMNS",
    "escape_null_marks",
    "restore_null_marks",
    "read_ledger",
    "read_ledger_csv",
    "read_ledger_table",
    "write_ledger_csv",
]
