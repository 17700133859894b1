"""Data-quality checks of the raw ledger export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.digest import row_digest
from loanbook.functions.parsing import is_month_start, parse_date_text, parse_decimal, parse_float
from loanbook.schema import LEDGER_COLUMNS

_INTEGER_COLUMNS = ["tenure", "installment_num"]
_AMOUNT_COLUMNS = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]


def failing_columns(raw: DataFrame) -> F.Column:
    """Names of the columns of a raw row whose value cannot be typed, ascending.

    Text fails when, trimmed, it is not empty and does not parse as its
    declared type; NULL and empty text never fail. ``snapshot_date`` fails
    when it is NULL.
    """

    def fails(name: str, parse) -> F.Column:
        text = F.trim(F.col(name))
        return F.when((F.length(text) > 0) & parse(text).isNull(), F.lit(name))

    def fails_as_number(name: str, parse) -> F.Column:
        # Almost every number is plain digits that fit any type; only other text is parsed. That rule is a
        # lambda to keep it out of the code for a row, which would become too large for the JVM to compile.
        text = F.trim(F.col(name))
        plain = F.translate(text, "0123456789", "").isin("", ".") & ~text.isin("", ".") & (F.length(text) < 30)
        odd = F.transform(F.array(text), lambda t: (F.length(t) > 0) & parse(t).isNull())[0]
        return F.when(plain, F.lit(None)).when(odd, F.lit(name))

    checks = {c: fails_as_number(c, parse_decimal) for c in _INTEGER_COLUMNS}
    checks |= {c: fails_as_number(c, parse_float) for c in _AMOUNT_COLUMNS}
    checks["loan_start_date"] = fails("loan_start_date", parse_date_text)
    checks["snapshot_date"] = F.when(F.col("snapshot_date").isNull(), F.lit("snapshot_date"))
    # The names are joined in ascending order, skipping passing columns, and
    # split again: plain string functions that stay in generated code, where
    # array filtering and sorting would be evaluated row by row.
    joined = F.concat_ws(",", *[checks[name] for name in sorted(checks)])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))


def with_failing_columns(raw: DataFrame) -> DataFrame:
    """Raw rows with ``bad_columns``, the list of their failing columns."""
    return raw.withColumn("bad_columns", failing_columns(raw))


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """Rows with at least one failing column, raw values unchanged."""
    return checked.where(F.size("bad_columns") > 0)


def passing_rows(checked: DataFrame) -> DataFrame:
    """Rows without failing columns, as raw ledger rows."""
    return checked.where(F.size("bad_columns") == 0).drop("bad_columns")


def ledger_duplicate_audit(raw: DataFrame) -> DataFrame:
    """Per stored ``snapshot_date`` value: rows, exact repeats and conflicting loans.

    Rows are first collapsed to distinct versions with their multiplicity,
    told apart by a digest, since almost every row is a version to keep in memory;
    a loan conflicts at a date when it has two or more distinct versions.
    Every step is an aggregate, so large groups (such as rows without a
    loan key) are combined inside tasks rather than gathered.
    """
    rows = raw.select("snapshot_date", "loan_id", row_digest(LEDGER_COLUMNS).alias("row"))
    versions = rows.groupBy("snapshot_date", "loan_id", "row").agg(F.count(F.lit(1)).alias("copies"))
    per_loan = versions.groupBy("snapshot_date", "loan_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_loan.groupBy("snapshot_date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("loan_id").isNotNull() & (F.col("versions") >= 2)).alias("conflicting_keys"),
    )


def loan_customer_conflicts(raw: DataFrame) -> DataFrame:
    """Loans whose rows carry two or more distinct borrower key texts."""
    keyed = raw.where(F.col("loan_id").isNotNull() & F.col("Customer_ID").isNotNull())
    per_loan = keyed.groupBy("loan_id").agg(F.array_sort(F.collect_set("Customer_ID")).alias("customer_ids"))
    return per_loan.where(F.size("customer_ids") >= 2).select(
        "loan_id", F.size("customer_ids").cast("int").alias("n_ids"), "customer_ids"
    )


def normalised_customer_key(c: F.Column) -> F.Column:
    """Borrower key with outer white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def customer_key_variants(raw: DataFrame) -> DataFrame:
    """Normalised borrower keys spelled in two or more raw ways, with their rows.

    Raw texts are first counted per (normalised key, text), so the grouping
    by normalised key only sees one row per distinct spelling.
    """
    keyed = raw.where(F.col("Customer_ID").isNotNull()).select(
        normalised_customer_key(F.col("Customer_ID")).alias("norm_key"), "Customer_ID"
    )
    spellings = keyed.where(F.length("norm_key") > 0).groupBy("norm_key", "Customer_ID").agg(
        F.count(F.lit(1)).alias("rows")
    )
    grouped = spellings.groupBy("norm_key").agg(
        F.array_sort(F.collect_list("Customer_ID")).alias("variants"), F.sum("rows").cast("bigint").alias("rows")
    )
    return grouped.where(F.size("variants") >= 2)


def late_row_report(raw: DataFrame, lag_days: int = 3) -> DataFrame:
    """Per monthly observation date: rows, rows exported late and the greatest lag.

    A row is late when ``extracted_at`` is after ``snapshot_date`` plus
    ``lag_days`` days; the lag is reported in days as a double.
    """
    monthly = raw.where(is_month_start(F.col("snapshot_date")))
    # Differences of the zone-free timestamps themselves, so no session time
    # zone (or its daylight-saving shifts) enters the lag.
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("snapshot_date"), F.col("extracted_at"))
    deadline = F.col("snapshot_date") + F.make_interval(days=F.lit(lag_days))
    return monthly.groupBy(F.col("snapshot_date").cast("date").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("extracted_at") > deadline).alias("late_rows"),
        F.max(lag_micros / F.lit(86_400_000_000.0)).cast("double").alias("max_lag_days"),
    )
