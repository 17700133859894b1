"""Ready-made jobs over a folder of Parquet tables.

Every job takes a session and the folder holding ``lms_loan_daily.parquet``
(and, where needed, ``label_definitions.parquet`` or ``run_requests.parquet``)
and returns a DataFrame; parameters default to the values the batch entry
points use. Jobs that write layers write a fresh datamart under the session's
checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.calendar import as_date, month_spine, month_starts
from loanbook.functions.delinquency import label_definition_tag as tag
from loanbook.operators import analysis, drift, early_scores, quality, requests, restatement
from loanbook.operators.borrowers import resolve_borrowers
from loanbook.operators.cleaning import enforce_schema, fill_numeric_nulls, midnight_rows, snapshot_filter
from loanbook.operators.forecast import roll_rate_forecast as project_buckets
from loanbook.operators.labels import gold_rows, labelled_rows, with_dpd_flag
from loanbook.operators.labels import label_projection as project_labels
from loanbook.operators.labels import mob_filter as keep_mob
from loanbook.operators.returns import loan_effective_rates
from loanbook.operators.silver import silver_rows
from loanbook.operators.survival import default_survival_curves as survival_curves
from loanbook.operators.training_set import label_training_set as join_known_past
from loanbook.plans import history, reach, refresh
from loanbook.plans.backfill import backfill_layers, incomplete_dates, monthly_backfill as run_backfill
from loanbook.plans.backfill import backfill_row_counts as count_layers
from loanbook.plans.retention import purge_expired
from loanbook.plans.stages import (
    Datamart,
    build_gold,
    build_gold_for_definitions,
    build_silver,
    distinct_definitions,
    labels_for_definitions,
    land_bronze,
)
from loanbook.schema import (
    DEFAULT_COHORT_CUTOFF,
    DEFAULT_DATE,
    DEFAULT_DPD,
    DEFAULT_END,
    DEFAULT_MOB,
    DEFAULT_START,
)
from loanbook.sources import layers
from loanbook.sources.ledger import read_ledger_table
from loanbook.workspace import fresh_store, stored

log = logging.getLogger(__name__)

DEFAULT_ROLLUP_DATE = "2024-12-01"
DEFAULT_WATERMARK = dt.datetime(2024, 6, 30)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ledger of the folder."""
    return read_ledger_table(spark, data_dir)


def _mart(spark: SparkSession, name: str) -> Datamart:
    return Datamart(fresh_store(spark, name))


def range_silver(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Silver rows of every first-of-month date from ``start``'s month to ``end``."""
    return silver_rows(snapshot_filter(_ledger(spark, data_dir), month_starts(start, end)))


def all_dates_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of every date on which the ledger has midnight rows."""
    return silver_rows(midnight_rows(_ledger(spark, data_dir)))


def current_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The current version of every (loan, midnight observation date).

    With ``columns`` only those and the key are read and merged.
    """
    return restatement.current_versions(_ledger(spark, data_dir), columns or None)


def range_labels(spark: SparkSession, data_dir: str, dpd: int = DEFAULT_DPD, mob: int = DEFAULT_MOB) -> DataFrame:
    """Label-store rows of the default month range, derived without storing them."""
    return gold_rows(range_silver(spark, data_dir), dpd, mob)


# ------------------------------------------------------------- scans ----

def snapshot_filter_job(spark: SparkSession, data_dir: str, dates=(DEFAULT_DATE,)) -> DataFrame:
    """Ledger rows observed exactly at midnight of the given dates."""
    return snapshot_filter(_ledger(spark, data_dir), list(dates))


def enforce_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with its declared types, before any zero fill."""
    return enforce_schema(_ledger(spark, data_dir))


def fill_numeric_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ledger rows with NULL and NaN set to 0 in every numeric column."""
    return fill_numeric_nulls(enforce_schema(_ledger(spark, data_dir)))


# ------------------------------------------------- row derivations ----

def month_on_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month on book of every silver row: the installment index after typing."""
    return all_dates_silver(spark, data_dir).select("loan_id", "snapshot_date", "installment_num", "mob")


def installments_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrears in installments of every silver row."""
    return all_dates_silver(spark, data_dir).select(
        "loan_id", "snapshot_date", "due_amt", "overdue_amt", "installments_missed"
    )


def first_missed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date the arrears of every silver row began."""
    return all_dates_silver(spark, data_dir).select(
        "loan_id", "snapshot_date", "installments_missed", "first_missed_date"
    )


def days_past_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days past due of every silver row."""
    return all_dates_silver(spark, data_dir).select(
        "loan_id", "snapshot_date", "overdue_amt", "first_missed_date", "dpd"
    )


def dpd_threshold_flag(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_DPD) -> DataFrame:
    """The 0/1 days-past-due flag of every silver row."""
    flagged = with_dpd_flag(all_dates_silver(spark, data_dir), threshold)
    return flagged.select("loan_id", "snapshot_date", "dpd", "dpd_flag")


def label_definition_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text tag of every registered label definition."""
    defs = _table(spark, data_dir, "label_definitions")
    return defs.select(F.col("def_id").cast("bigint"), tag(F.col("dpd"), F.col("mob")).alias("label_def"))


def mob_filter(spark: SparkSession, data_dir: str, mob: int = DEFAULT_MOB) -> DataFrame:
    """Silver rows at exactly month on book ``mob``."""
    return keep_mob(all_dates_silver(spark, data_dir), mob)


def matured_cohort_filter(spark: SparkSession, data_dir: str, cutoff=DEFAULT_COHORT_CUTOFF) -> DataFrame:
    """Silver rows of the default range for loans started before ``cutoff``."""
    return analysis.matured_cohort_filter(range_silver(spark, data_dir), cutoff)


def final_installment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matured cohort's rows at the final installment, flagged."""
    return analysis.final_installment_outcomes(analysis.matured_cohort_filter(range_silver(spark, data_dir)))


def label_projection(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """The five label-store columns of one date's labelled rows."""
    silver = silver_rows(snapshot_filter(_ledger(spark, data_dir), [date]))
    return project_labels(labelled_rows(silver, DEFAULT_DPD, DEFAULT_MOB))


# ----------------------------------------------------------- reports ----

def snapshot_row_counts(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Ledger rows per month of the range (0 when empty) and their total."""
    days = month_starts(start, end)
    rows = snapshot_filter(_ledger(spark, data_dir), days).select(F.col("snapshot_date").cast("date"))
    return analysis.snapshot_row_counts(rows, month_spine(spark, start, end))


def bad_rate_by_mob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad rate per month on book over the matured cohort of the default range."""
    return analysis.bad_rate_by_mob(range_silver(spark, data_dir))


def bad_rate_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bad-rate curve, ordered by month on book."""
    return analysis.bad_rate_curve(bad_rate_by_mob(spark, data_dir))


def vintage_bad_rate_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad rate by month on book for each origination month."""
    return analysis.vintage_bad_rate_curves(range_silver(spark, data_dir))


def cumulative_bad_rate_by_mob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of matured-cohort loans ever 30+ days past due by each month on book."""
    return analysis.cumulative_bad_rate_by_mob(range_silver(spark, data_dir))


def dpd_bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and balance per observation date and dpd bucket."""
    return analysis.dpd_bucket_distribution(range_silver(spark, data_dir))


def portfolio_snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary line per observation date of the default range."""
    return analysis.portfolio_snapshot_summary(range_silver(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct borrowers per observation date."""
    return analysis.approx_distinct_customers(range_silver(spark, data_dir))


def approx_dpd_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate dpd percentiles of delinquent rows per observation date."""
    return analysis.approx_dpd_percentiles(range_silver(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers holding at least one percent of all ledger rows."""
    return analysis.heavy_customers(_ledger(spark, data_dir))


def label_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels and bad share per observation date of the label store."""
    return analysis.label_class_balance(range_labels(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 label-store rows in a fixed order."""
    return analysis.table_preview(range_labels(spark, data_dir))


def label_vs_final_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per (month-6 label, final-installment outcome)."""
    return analysis.label_vs_final_outcome_from_silver(range_silver(spark, data_dir), DEFAULT_DPD, DEFAULT_MOB)


def registered_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registered ``(dpd, mob)`` pairs with their tags."""
    return distinct_definitions(_table(spark, data_dir, "label_definitions"))


def label_definition_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels and bad share of every registered definition over the default range."""
    defs = registered_definitions(spark, data_dir)
    labels, _ = labels_for_definitions(spark, range_silver(spark, data_dir), _table(spark, data_dir, "label_definitions"))
    return analysis.label_definition_sensitivity(labels, defs)


# ---------------------------------------------- current-version views ----

def latest_loan_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's most recent current observation."""
    return restatement.latest_loan_state(current_rows(spark, data_dir, "mob", "dpd", "overdue_amt", "balance"))


def first_bad_mob(spark: SparkSession, data_dir: str) -> DataFrame:
    """First month on book and date at which each loan reached 30 dpd."""
    return restatement.first_bad_mob(current_rows(spark, data_dir, "mob", "dpd"))


def cured_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans that reached 30 dpd and later returned to no arrears."""
    return restatement.cured_loans(current_rows(spark, data_dir, "dpd"))


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month dpd bucket transitions over the default range."""
    return restatement.roll_rate_matrix(current_rows(spark, data_dir, "dpd"), DEFAULT_START, DEFAULT_END)


def roll_rate_forecast(spark: SparkSession, data_dir: str, date=DEFAULT_ROLLUP_DATE, horizons: int = 12) -> DataFrame:
    """Bucket mix of the loans at ``date`` projected 1 to 12 months ahead."""
    current = current_rows(spark, data_dir, "dpd")
    matrix = restatement.roll_rate_matrix(current, DEFAULT_START, DEFAULT_END)
    return project_buckets(restatement.loans_per_bucket(current, date), matrix, horizons)


def cohort_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative share of each vintage's principal lost, by month on book."""
    return restatement.cohort_loss_curves(current_rows(spark, data_dir, "loan_start_date", "loan_amt", "balance", "mob", "dpd"))


def loss_provision_matrix(spark: SparkSession, data_dir: str, date=DEFAULT_ROLLUP_DATE) -> DataFrame:
    """Loss provision per dpd bucket on one date."""
    return restatement.loss_provision_matrix(current_rows(spark, data_dir, "balance", "dpd"), date)


def customer_delinquency_rollup(spark: SparkSession, data_dir: str, date=DEFAULT_ROLLUP_DATE) -> DataFrame:
    """Per borrower on one date: loans, bad loans, worst dpd, balance."""
    return restatement.customer_delinquency_rollup(current_rows(spark, data_dir, "Customer_ID", "dpd", "balance"), date)


def top_customer_exposure(spark: SparkSession, data_dir: str, date=DEFAULT_ROLLUP_DATE) -> DataFrame:
    """The ten borrowers with the largest balance on one date."""
    return analysis.top_customer_exposure(customer_delinquency_rollup(spark, data_dir, date))


def arrears_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows whose arrears do not follow from the previous month."""
    return restatement.arrears_reconciliation(current_rows(spark, data_dir, "due_amt", "paid_amt", "overdue_amt"))


# ----------------------------------------------------- data quality ----

def ledger_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact repeats and conflicting loans per stored observation date."""
    return quality.ledger_duplicate_audit(_ledger(spark, data_dir))


def loan_customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose rows disagree on the borrower key."""
    return quality.loan_customer_conflicts(_ledger(spark, data_dir))


def customer_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower keys spelled in several raw ways."""
    return quality.customer_key_variants(_ledger(spark, data_dir))


def loan_panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months missing inside each loan's monthly series."""
    return restatement.loan_panel_gaps(_ledger(spark, data_dir))


def late_row_report(spark: SparkSession, data_dir: str, lag_days: int = 3) -> DataFrame:
    """Rows exported late per monthly observation date."""
    return quality.late_row_report(_ledger(spark, data_dir), lag_days)


def ledger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ledger, land what passes into bronze, and return the rows set aside with their failing columns."""
    mart = _mart(spark, "quarantine")
    passed, quarantined = refresh.validate_ledger(spark, _ledger(spark, data_dir), mart)
    refresh.land_validated(spark, passed, mart)
    return refresh.read_quarantine(spark, quarantined)


def run_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates and label definition of every operator request, or its rejection."""
    return requests.run_request_dates(_table(spark, data_dir, "run_requests"))


# ------------------------------------------------------ layer jobs ----

def bronze_ingest(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Land one date into bronze and return the partition read back."""
    mart = _mart(spark, "bronze-ingest")
    land_bronze(_ledger(spark, data_dir), mart, [as_date(date)])
    return layers.read_bronze_date(spark, mart.bronze, date)


def csv_snapshot_scan(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Land one date into bronze, then read only that partition by its header."""
    return bronze_ingest(spark, data_dir, date)


def csv_snapshot_sink(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Write one date's raw rows as its bronze partition and read it back."""
    mart = _mart(spark, "bronze-sink")
    day = as_date(date)
    layers.write_bronze(snapshot_filter(_ledger(spark, data_dir), [day]), mart.bronze, [day])
    return layers.read_bronze_date(spark, mart.bronze, day)


def silver_loan_table(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Land one date into bronze and silver; return the silver partition."""
    mart = _mart(spark, "silver")
    day = as_date(date)
    land_bronze(_ledger(spark, data_dir), mart, [day])
    build_silver(spark, mart, [day])
    return layers.read_silver(spark, mart.silver, [day])


def parquet_snapshot_scan(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Read back one date's silver partition with the silver schema."""
    return silver_loan_table(spark, data_dir, date)


def parquet_snapshot_sink(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Write one date's silver rows as its partition and read it back."""
    mart = _mart(spark, "silver-sink")
    day = as_date(date)
    rows = silver_rows(snapshot_filter(_ledger(spark, data_dir), [day]))
    layers.write_silver(rows, mart.silver, [day])
    return layers.read_silver(spark, mart.silver, [day])


def gold_label_store(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Land one date through bronze, silver and gold; return its labels."""
    mart = _mart(spark, "gold")
    day = as_date(date)
    land_bronze(_ledger(spark, data_dir), mart, [day])
    build_silver(spark, mart, [day])
    build_gold(spark, mart, [day], DEFAULT_DPD, DEFAULT_MOB)
    return layers.read_gold(spark, mart.gold, [day])


def monthly_backfill(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Backfill the month range into a fresh datamart; return the label store."""
    return run_backfill(spark, _ledger(spark, data_dir), _mart(spark, "backfill"), start, end)


def label_store_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the whole label store after the default backfill."""
    labels = monthly_backfill(spark, data_dir)
    return labels.agg(F.count(F.lit(1)).alias("label_rows"))


def parquet_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored silver date as one table after the default backfill."""
    mart = _mart(spark, "history")
    backfill_layers(spark, _ledger(spark, data_dir), mart, month_starts(DEFAULT_START, DEFAULT_END))
    return layers.read_silver(spark, mart.silver)


def bad_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze and silver, then the bad-rate curve from all stored silver."""
    mart = _mart(spark, "bad-rate-report")
    days = month_starts(DEFAULT_START, DEFAULT_END)
    backfill_layers(spark, _ledger(spark, data_dir), mart, days, layers_to_run=("bronze", "silver"))
    return analysis.bad_rate_curve(analysis.bad_rate_by_mob(layers.read_silver(spark, mart.silver)))


def multi_definition_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of every registered definition over the default range, side by side."""
    mart = _mart(spark, "definitions")
    days = month_starts(DEFAULT_START, DEFAULT_END)
    backfill_layers(spark, _ledger(spark, data_dir), mart, days, layers_to_run=("bronze", "silver"))
    build_gold_for_definitions(spark, mart, days, _table(spark, data_dir, "label_definitions"))
    return layers.read_gold(spark, mart.gold)


def backfill_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per month in the ledger and in each layer after a default backfill.

    Months whose bronze or silver rows differ from the ledger's are logged.
    """
    ledger, mart, days = _ledger(spark, data_dir), _mart(spark, "row-counts"), month_starts(DEFAULT_START, DEFAULT_END)
    backfill_layers(spark, ledger, mart, days)
    counts = count_layers(spark, ledger, mart, days)
    for row in incomplete_dates(counts).collect():
        log.warning("%s is incomplete: %s", row["snapshot_date"], row)
    return counts


def one_date_ingest(spark: SparkSession, data_dir: str, text: str = DEFAULT_DATE) -> DataFrame:
    """Check a typed date and land it into bronze only."""
    return refresh.one_date_ingest(spark, _ledger(spark, data_dir), _mart(spark, "one-date"), text)


def incremental_snapshot_refresh(spark: SparkSession, data_dir: str, watermark=DEFAULT_WATERMARK) -> DataFrame:
    """Rebuild the dates touched by rows exported after ``watermark``."""
    return refresh.incremental_snapshot_refresh(spark, _ledger(spark, data_dir), _mart(spark, "refresh"), watermark)


def ledger_restatement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ledger into a keyed current-version table and read it back."""
    root = _mart(spark, "current").path("current")
    refresh.merge_into_current(spark, _ledger(spark, data_dir), root)
    return refresh.read_current(spark, root)


def label_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How later exports change the month-6 labels of the default range."""
    versions = restatement.first_and_current_versions(_ledger(spark, data_dir))
    return restatement.label_stability(versions, DEFAULT_START, DEFAULT_END, DEFAULT_DPD, DEFAULT_MOB)


def arrears_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio arrears rolled forward month by month over the default range."""
    return restatement.arrears_roll_forward(current_rows(spark, data_dir, "due_amt", "paid_amt", "overdue_amt"), DEFAULT_START, DEFAULT_END)


def vintage_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll-rate matrix per origination month over the default range."""
    return restatement.vintage_roll_rates(current_rows(spark, data_dir, "loan_start_date", "dpd"), DEFAULT_START, DEFAULT_END)


# ------------------------------------------- borrowers, versions, scores ----

def borrower_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """One borrower per loan, however its borrower keys are written."""
    return resolve_borrowers(_ledger(spark, data_dir))


def ledger_version_history(spark: SparkSession, data_dir: str, watermark=DEFAULT_WATERMARK) -> DataFrame:
    """Store the exports up to ``watermark``, then the later ones; return all versions with their validity."""
    ledger, root = _ledger(spark, data_dir), fresh_store(spark, "history")
    late = F.col("extracted_at") > F.lit(watermark).cast("timestamp_ntz")
    history.add_exports(spark, ledger.where(~late), root)
    history.add_exports(spark, ledger.where(late), root)
    return history.read_history(spark, root)


def _early_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    current = current_rows(spark, data_dir, "mob", "dpd")
    return stored(early_scores.early_histories(current, DEFAULT_START, DEFAULT_END), "early-histories")[0]


def early_default_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a bad month-6 label for every loan that has none yet."""
    return early_scores.early_default_scores(_early_histories(spark, data_dir))


def early_default_backtest(spark: SparkSession, data_dir: str, start="2024-01-01", end=DEFAULT_END) -> DataFrame:
    """How well early scores would have foretold each month's labels, learning only from earlier ones."""
    return early_scores.early_default_backtest(_early_histories(spark, data_dir), month_starts(start, end))


def default_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each origination month's loans without default by month on book."""
    return survival_curves(current_rows(spark, data_dir, "loan_start_date", "tenure", "mob", "dpd"))


def loan_effective_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each finished loan earned or lost per month."""
    return loan_effective_rates(current_rows(spark, data_dir, "loan_start_date", "tenure", "loan_amt", "paid_amt"))


def borrower_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the borrowers of each month, then estimate those of every range of months."""
    root = fresh_store(spark, "reach")
    reach.summarise_months(_ledger(spark, data_dir), root, month_starts(DEFAULT_START, DEFAULT_END))
    return reach.borrower_reach(spark, root, DEFAULT_START, DEFAULT_END)


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's values have shifted from the month before."""
    return drift.snapshot_drift(range_silver(spark, data_dir))


def retention_purge(spark: SparkSession, data_dir: str, retention_date="2024-01-01") -> DataFrame:
    """Backfill the default range, then delete the borrowers not seen since ``retention_date``."""
    ledger, mart, days = _ledger(spark, data_dir), _mart(spark, "retention"), month_starts(DEFAULT_START, DEFAULT_END)
    backfill_layers(spark, ledger, mart, days)
    return purge_expired(spark, ledger, mart, days, retention_date)


def label_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month-6 label with what the ledger had shown of its borrower before the loan began."""
    current = current_rows(spark, data_dir, "Customer_ID", "loan_start_date", "mob", "dpd")
    return join_known_past(_ledger(spark, data_dir), current, DEFAULT_START, DEFAULT_END)
