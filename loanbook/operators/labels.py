"""Default labels read at one month on book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.delinquency import dpd_flag, label_definition_tag
from loanbook.schema import GOLD_COLUMNS


def mob_filter(silver: DataFrame, mob: int) -> DataFrame:
    """Silver rows at exactly month on book ``mob``."""
    return silver.where(F.col("mob") == F.lit(mob))


def with_dpd_flag(frame: DataFrame, threshold: int, name: str = "dpd_flag") -> DataFrame:
    """Add the 0/1 flag of ``dpd >= threshold`` (NULL dpd gives 0)."""
    return frame.withColumn(name, dpd_flag(F.col("dpd"), threshold))


def labelled_rows(silver: DataFrame, dpd: int, mob: int) -> DataFrame:
    """Silver rows at month on book ``mob`` with ``label`` and ``label_def`` added.

    The label is point-in-time: only the row at exactly ``mob`` is read, so a
    loan that cured earlier is good and a younger loan gets no row. Repeated
    rows give repeated labels.
    """
    return with_dpd_flag(mob_filter(silver, mob), dpd, "label").withColumn(
        "label_def", label_definition_tag(dpd, mob)
    )


def label_projection(labelled: DataFrame) -> DataFrame:
    """The five label-store columns, in order."""
    return labelled.select(*GOLD_COLUMNS)


def gold_rows(silver: DataFrame, dpd: int, mob: int) -> DataFrame:
    """Label-store rows of silver rows for the definition ``(dpd, mob)``."""
    return label_projection(labelled_rows(silver, dpd, mob))


def gold_rows_for_definitions(silver: DataFrame, definitions: DataFrame) -> DataFrame:
    """Label-store rows for many ``(dpd, mob)`` definitions in one pass over silver.

    ``definitions`` holds distinct non-NULL ``dpd`` and ``mob`` pairs. Each
    silver row joins the definitions read at its own month on book, so silver
    is scanned once however many definitions there are. The caller broadcasts
    ``definitions`` when its size is known to be small.
    """
    joined = silver.join(
        definitions.select(F.col("dpd").alias("_t"), F.col("mob").alias("_m")),
        F.col("mob") == F.col("_m"),
        "inner",
    )
    return joined.select(
        "loan_id",
        "Customer_ID",
        F.when(F.col("dpd") >= F.col("_t"), F.lit(1)).otherwise(F.lit(0)).alias("label"),
        label_definition_tag(F.col("_t"), F.col("_m")).alias("label_def"),
        "snapshot_date",
    )
