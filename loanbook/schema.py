"""Column layouts of the ledger and of the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw ledger columns, in their declared order. Everything the export produces is
# text except the two timestamps, which arrive typed.
LEDGER_TEXT_COLUMNS = [
    "loan_id",
    "Customer_ID",
    "loan_start_date",
    "tenure",
    "installment_num",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
]
LEDGER_COLUMNS = LEDGER_TEXT_COLUMNS + ["snapshot_date", "extracted_at"]

RAW_LEDGER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LEDGER_TEXT_COLUMNS]
    + [
        T.StructField("snapshot_date", T.TimestampNTZType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

# Declared types that silver enforces, by column name.
DECLARED_TYPES: dict[str, T.DataType] = {
    "loan_id": T.StringType(),
    "Customer_ID": T.StringType(),
    "loan_start_date": T.DateType(),
    "tenure": T.IntegerType(),
    "installment_num": T.IntegerType(),
    "loan_amt": T.FloatType(),
    "due_amt": T.FloatType(),
    "paid_amt": T.FloatType(),
    "overdue_amt": T.FloatType(),
    "balance": T.FloatType(),
    "snapshot_date": T.DateType(),
    "extracted_at": T.TimestampNTZType(),
}

TYPED_LEDGER_SCHEMA = T.StructType([T.StructField(c, DECLARED_TYPES[c]) for c in LEDGER_COLUMNS])

DELINQUENCY_FIELDS = [
    T.StructField("mob", T.IntegerType()),
    T.StructField("installments_missed", T.IntegerType()),
    T.StructField("first_missed_date", T.DateType()),
    T.StructField("dpd", T.IntegerType()),
]

SILVER_SCHEMA = T.StructType(list(TYPED_LEDGER_SCHEMA.fields) + DELINQUENCY_FIELDS)
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("Customer_ID", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("label_def", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)
GOLD_COLUMNS = GOLD_SCHEMA.fieldNames()

# Days-past-due buckets of the delinquency reports, in reporting order.
DPD_BUCKETS = ["current", "1-29", "30-59", "60-89", "90+", "unknown"]

# Defaults of the batch entry points: the monthly backfill range, the label
# definition, the matured-cohort cutoff and the final installment checked.
DEFAULT_START = "2023-01-01"
DEFAULT_END = "2024-12-01"
DEFAULT_DATE = "2024-01-01"
DEFAULT_DPD = 30
DEFAULT_MOB = 6
DEFAULT_COHORT_CUTOFF = "2024-01-01"
DEFAULT_FINAL_INSTALLMENT = 10


def missing_columns(columns: list[str], required: list[str]) -> list[str]:
    """Declared columns absent from ``columns``, in declared order."""
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(columns: list[str], required: list[str], what: str = "ledger") -> None:
    """Raise a ``ValueError`` naming every declared column that is missing."""
    missing = missing_columns(columns, required)
    if missing:
        raise ValueError(f"{what} is missing declared column(s): {', '.join(missing)}")
