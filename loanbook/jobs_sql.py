"""SQL restatements of the jobs in ``loanbook.jobs``, in DuckDB's dialect.

Each constant states, over tables registered as views under their own names
(``lms_loan_daily``, ``label_definitions``, ``run_requests``), what the job of
the same name returns. They are independent restatements of the rules used
to test the Spark jobs, written without Spark's functions: casts go through
DuckDB's own parsers and every Spark-specific behaviour (32-bit amounts
divided as doubles, division by zero giving NULL, month arithmetic clamped
to month end) is spelled out.
"""

from __future__ import annotations

from loanbook.functions.calendar import month_starts
from loanbook.schema import DEFAULT_END, DEFAULT_START

_MIDNIGHT = "snapshot_date = CAST(CAST(snapshot_date AS DATE) AS TIMESTAMP)"
DEFAULT_RANGE = "snapshot_date IN ({})".format(
    ", ".join(f"TIMESTAMP '{d.isoformat()} 00:00:00'" for d in month_starts(DEFAULT_START, DEFAULT_END))
)


def _int(c: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST(trim({c}) AS DECIMAL(38,9))) AS INTEGER)"


def _float(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS FLOAT)"


def _fill(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN CAST(0 AS FLOAT) ELSE {c} END AS {c}"


_TYPED_SELECT = f"""
    loan_id, Customer_ID,
    CASE WHEN regexp_full_match(trim(loan_start_date), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
         THEN CAST(try_strptime(trim(loan_start_date), '%Y-%m-%d') AS DATE) END AS loan_start_date,
    {_int('tenure')} AS tenure,
    {_int('installment_num')} AS installment_num,
    {_float('loan_amt')} AS loan_amt,
    {_float('due_amt')} AS due_amt,
    {_float('paid_amt')} AS paid_amt,
    {_float('overdue_amt')} AS overdue_amt,
    {_float('balance')} AS balance,
    CAST(snapshot_date AS DATE) AS snapshot_date,
    extracted_at"""


def silver_ctes(where: str, source: str = "lms_loan_daily") -> str:
    """CTEs ending in ``silver``: the silver rows of ``source`` rows matching ``where``."""
    return f"""
typed AS (SELECT {_TYPED_SELECT} FROM {source} WHERE {where}),
missed AS (
  SELECT *, coalesce(TRY_CAST(ceil(CAST(overdue_amt AS DOUBLE) / nullif(CAST(due_amt AS DOUBLE), 0)) AS INTEGER), 0)
            AS installments_missed
  FROM typed),
filled AS (
  SELECT loan_id, Customer_ID, loan_start_date, coalesce(tenure, 0) AS tenure,
         coalesce(installment_num, 0) AS installment_num,
         {_fill('loan_amt')}, {_fill('due_amt')}, {_fill('paid_amt')}, {_fill('overdue_amt')}, {_fill('balance')},
         snapshot_date, extracted_at, installments_missed
  FROM missed),
dated AS (
  SELECT *, installment_num AS mob,
         CASE WHEN installments_missed > 0
               AND installments_missed <= (year(snapshot_date) - 1) * 12 + month(snapshot_date) - 1
              THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
  FROM filled),
silver AS (
  SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
         overdue_amt, balance, snapshot_date, extracted_at, mob, installments_missed, first_missed_date,
         CAST(CASE WHEN overdue_amt > 0 THEN date_diff('day', first_missed_date, snapshot_date) ELSE 0 END
              AS INTEGER) AS dpd
  FROM dated)"""


RANGE_SILVER_CTES = silver_ctes(DEFAULT_RANGE)
MIDNIGHT_SILVER_CTES = silver_ctes(_MIDNIGHT)
ONE_DATE_SILVER_CTES = silver_ctes("snapshot_date = TIMESTAMP '2024-01-01 00:00:00'")

CURRENT_CTES = (
    silver_ctes(f"loan_id IS NOT NULL AND {_MIDNIGHT}")
    + """,
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extracted_at DESC) AS rn
    FROM silver)
  WHERE rn = 1)"""
)

_BUCKET = """CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd <= 0 THEN 'current' WHEN dpd < 30 THEN '1-29'
     WHEN dpd < 60 THEN '30-59' WHEN dpd < 90 THEN '60-89' ELSE '90+' END"""

_RAW = """loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
       overdue_amt, balance, snapshot_date, extracted_at"""

SNAPSHOT_FILTER = f"SELECT {_RAW} FROM lms_loan_daily WHERE snapshot_date = TIMESTAMP '2024-01-01 00:00:00'"

ENFORCE_SCHEMA = f"SELECT {_TYPED_SELECT} FROM lms_loan_daily"

FILL_NUMERIC_NULLS = f"""
WITH typed AS (SELECT {_TYPED_SELECT} FROM lms_loan_daily)
SELECT loan_id, Customer_ID, loan_start_date, coalesce(tenure, 0) AS tenure,
       coalesce(installment_num, 0) AS installment_num,
       {_fill('loan_amt')}, {_fill('due_amt')}, {_fill('paid_amt')}, {_fill('overdue_amt')}, {_fill('balance')},
       snapshot_date, extracted_at
FROM typed"""

MONTH_ON_BOOK = f"WITH {MIDNIGHT_SILVER_CTES} SELECT loan_id, snapshot_date, installment_num, mob FROM silver"

INSTALLMENTS_MISSED = (
    f"WITH {MIDNIGHT_SILVER_CTES} SELECT loan_id, snapshot_date, due_amt, overdue_amt, installments_missed FROM silver"
)

FIRST_MISSED_DATE = (
    f"WITH {MIDNIGHT_SILVER_CTES} SELECT loan_id, snapshot_date, installments_missed, first_missed_date FROM silver"
)

DAYS_PAST_DUE = (
    f"WITH {MIDNIGHT_SILVER_CTES} SELECT loan_id, snapshot_date, overdue_amt, first_missed_date, dpd FROM silver"
)

DPD_THRESHOLD_FLAG = f"""WITH {MIDNIGHT_SILVER_CTES}
SELECT loan_id, snapshot_date, dpd, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS dpd_flag FROM silver"""

LABEL_DEFINITION_TAG = """
SELECT CAST(def_id AS BIGINT) AS def_id, CAST(dpd AS VARCHAR) || 'dpd_' || CAST(mob AS VARCHAR) || 'mob' AS label_def
FROM label_definitions"""

MOB_FILTER = f"WITH {MIDNIGHT_SILVER_CTES} SELECT * FROM silver WHERE mob = 6"

MATURED_COHORT_FILTER = f"WITH {RANGE_SILVER_CTES} SELECT * FROM silver WHERE loan_start_date < DATE '2024-01-01'"

FINAL_INSTALLMENT_OUTCOMES = f"""WITH {RANGE_SILVER_CTES}
SELECT *, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS dpd_flag FROM silver
WHERE loan_start_date < DATE '2024-01-01' AND installment_num = 10"""

_GOLD_SELECT = """loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label,
       '30dpd_6mob' AS label_def, snapshot_date"""

LABEL_PROJECTION = f"WITH {ONE_DATE_SILVER_CTES} SELECT {_GOLD_SELECT} FROM silver WHERE mob = 6"

GOLD_LABEL_STORE = LABEL_PROJECTION

SILVER_LOAN_TABLE = f"WITH {ONE_DATE_SILVER_CTES} SELECT * FROM silver"

MONTHLY_BACKFILL = f"WITH {RANGE_SILVER_CTES} SELECT {_GOLD_SELECT} FROM silver WHERE mob = 6"

LABEL_STORE_READBACK = f"WITH {RANGE_SILVER_CTES} SELECT count(*) AS label_rows FROM silver WHERE mob = 6"

PARQUET_HISTORY_SCAN = f"WITH {RANGE_SILVER_CTES} SELECT * FROM silver"

BRONZE_INGEST = SNAPSHOT_FILTER

SNAPSHOT_ROW_COUNTS = f"""
WITH spine AS (SELECT CAST(d AS DATE) AS snapshot_date
               FROM generate_series(DATE '{DEFAULT_START}', DATE '{DEFAULT_END}', INTERVAL 1 MONTH) t(d)),
counts AS (SELECT CAST(snapshot_date AS DATE) AS snapshot_date, count(*) AS rows
           FROM lms_loan_daily WHERE {DEFAULT_RANGE} GROUP BY 1),
per_date AS (SELECT spine.snapshot_date, CAST(coalesce(counts.rows, 0) AS BIGINT) AS rows
             FROM spine LEFT JOIN counts USING (snapshot_date))
SELECT * FROM per_date
UNION ALL SELECT CAST(NULL AS DATE), CAST(sum(rows) AS BIGINT) FROM per_date"""

BAD_RATE_BY_MOB = f"""WITH {RANGE_SILVER_CTES}
SELECT mob, avg(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS bad_rate
FROM silver WHERE loan_start_date < DATE '2024-01-01' GROUP BY mob"""

BAD_RATE_CURVE = BAD_RATE_BY_MOB + " ORDER BY mob"

BAD_RATE_REPORT = BAD_RATE_CURVE

VINTAGE_BAD_RATE_CURVES = f"""WITH {RANGE_SILVER_CTES}
SELECT CAST(date_trunc('month', loan_start_date) AS DATE) AS vintage, mob, count(*) AS rows,
       avg(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS bad_rate
FROM silver WHERE loan_start_date IS NOT NULL GROUP BY 1, 2"""

CUMULATIVE_BAD_RATE_BY_MOB = f"""WITH {RANGE_SILVER_CTES},
cohort AS (SELECT * FROM silver WHERE loan_start_date < DATE '2024-01-01' AND loan_id IS NOT NULL),
at_mob AS (SELECT DISTINCT loan_id, mob FROM cohort)
SELECT a.mob, count(*) AS loans,
       avg(CASE WHEN EXISTS (SELECT 1 FROM cohort c WHERE c.loan_id = a.loan_id AND c.mob <= a.mob AND c.dpd >= 30)
                THEN 1 ELSE 0 END) AS ever_bad_rate
FROM at_mob a GROUP BY a.mob"""

DPD_BUCKET_DISTRIBUTION = f"""WITH {RANGE_SILVER_CTES}
SELECT snapshot_date, {_BUCKET} AS bucket, count(*) AS rows, sum(CAST(balance AS DOUBLE)) AS balance
FROM silver GROUP BY 1, 2"""

PORTFOLIO_SNAPSHOT_SUMMARY = f"""WITH {RANGE_SILVER_CTES}
SELECT snapshot_date, count(*) AS rows, count(DISTINCT loan_id) AS loans, count(DISTINCT Customer_ID) AS customers,
       sum(CAST(balance AS DOUBLE)) AS balance, sum(CAST(overdue_amt AS DOUBLE)) AS overdue,
       count(*) FILTER (WHERE dpd >= 30) AS bad_rows
FROM silver GROUP BY snapshot_date"""

LABEL_CLASS_BALANCE = f"""WITH {RANGE_SILVER_CTES}, gold AS (SELECT {_GOLD_SELECT} FROM silver WHERE mob = 6)
SELECT snapshot_date, count(*) AS labels, count(*) FILTER (WHERE label = 1) AS bad,
       count(*) FILTER (WHERE label = 1) / count(*) AS bad_share
FROM gold GROUP BY snapshot_date"""

TABLE_PREVIEW = f"""WITH {RANGE_SILVER_CTES}, gold AS (SELECT {_GOLD_SELECT} FROM silver WHERE mob = 6)
SELECT * FROM gold
ORDER BY snapshot_date NULLS FIRST, loan_id NULLS FIRST, Customer_ID NULLS FIRST, label NULLS FIRST,
         label_def NULLS FIRST
LIMIT 20"""

_DEFINITIONS = """defs AS (SELECT DISTINCT CAST(dpd AS INTEGER) AS dpd, CAST(mob AS INTEGER) AS mob,
                          CAST(dpd AS VARCHAR) || 'dpd_' || CAST(mob AS VARCHAR) || 'mob' AS label_def
              FROM label_definitions WHERE dpd IS NOT NULL AND mob IS NOT NULL)"""

MULTI_DEFINITION_LABEL_STORE = f"""WITH {RANGE_SILVER_CTES}, {_DEFINITIONS}
SELECT s.loan_id, s.Customer_ID, CASE WHEN s.dpd >= d.dpd THEN 1 ELSE 0 END AS label, d.label_def, s.snapshot_date
FROM silver s JOIN defs d ON s.mob = d.mob"""

LABEL_DEFINITION_SENSITIVITY = f"""WITH {RANGE_SILVER_CTES}, {_DEFINITIONS},
labels AS (SELECT d.label_def, CASE WHEN s.dpd >= d.dpd THEN 1 ELSE 0 END AS label
           FROM silver s JOIN defs d ON s.mob = d.mob),
per_def AS (SELECT label_def, count(*) AS labels, count(*) FILTER (WHERE label = 1) AS bad FROM labels GROUP BY 1)
SELECT d.label_def, d.dpd, d.mob, CAST(coalesce(p.labels, 0) AS BIGINT) AS labels,
       CAST(coalesce(p.bad, 0) AS BIGINT) AS bad,
       CASE WHEN coalesce(p.labels, 0) > 0 THEN p.bad / p.labels END AS bad_share
FROM defs d LEFT JOIN per_def p USING (label_def)"""

LABEL_VS_FINAL_OUTCOME = f"""WITH {RANGE_SILVER_CTES},
labels AS (SELECT loan_id, max(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS label
           FROM silver WHERE mob = 6 AND loan_id IS NOT NULL GROUP BY 1),
finals AS (SELECT loan_id, max(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS final_bad FROM silver
           WHERE loan_start_date < DATE '2024-01-01' AND installment_num = 10 AND loan_id IS NOT NULL GROUP BY 1)
SELECT label, final_bad, count(*) AS loans FROM labels JOIN finals USING (loan_id) GROUP BY 1, 2"""

LEDGER_RESTATEMENT_MERGE = f"WITH {CURRENT_CTES} SELECT * FROM current"

LATEST_LOAN_STATE = f"""WITH {CURRENT_CTES}
SELECT loan_id, snapshot_date, mob, dpd, overdue_amt, balance FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date DESC) AS rn FROM current)
WHERE rn = 1"""

FIRST_BAD_MOB = f"""WITH {CURRENT_CTES}
SELECT loan_id, mob AS first_bad_mob, snapshot_date AS first_bad_date FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS rn FROM current WHERE dpd >= 30)
WHERE rn = 1"""

CURED_LOANS = f"""WITH {CURRENT_CTES},
bad AS (SELECT loan_id, min(snapshot_date) AS first_bad_date FROM current WHERE dpd >= 30 GROUP BY 1)
SELECT b.loan_id, b.first_bad_date, min(c.snapshot_date) AS cure_date
FROM bad b JOIN current c ON c.loan_id = b.loan_id AND c.snapshot_date > b.first_bad_date AND c.dpd = 0
GROUP BY 1, 2"""

CUSTOMER_DELINQUENCY_ROLLUP = f"""WITH {CURRENT_CTES}
SELECT Customer_ID, count(DISTINCT loan_id) AS loans, count(DISTINCT loan_id) FILTER (WHERE dpd >= 30) AS bad_loans,
       max(dpd) AS worst_dpd, sum(CAST(balance AS DOUBLE)) AS balance
FROM current WHERE snapshot_date = DATE '2024-12-01' AND Customer_ID IS NOT NULL GROUP BY 1"""

TOP_CUSTOMER_EXPOSURE = f"""WITH r AS ({CUSTOMER_DELINQUENCY_ROLLUP})
SELECT CAST(row_number() OVER (ORDER BY balance DESC, Customer_ID) AS INTEGER) AS rank, Customer_ID, loans, balance
FROM r ORDER BY balance DESC, Customer_ID LIMIT 10"""

ARREARS_RECONCILIATION = f"""WITH {CURRENT_CTES},
monthly AS (SELECT * FROM current WHERE day(snapshot_date) = 1)
SELECT m.loan_id, m.snapshot_date, CAST(m.overdue_amt AS DOUBLE) AS overdue_amt,
       CAST(p.overdue_amt AS DOUBLE) + CAST(m.due_amt AS DOUBLE) - CAST(m.paid_amt AS DOUBLE) AS expected
FROM monthly m JOIN monthly p
  ON p.loan_id = m.loan_id AND p.snapshot_date = CAST(m.snapshot_date - INTERVAL 1 MONTH AS DATE)
WHERE abs(CAST(m.overdue_amt AS DOUBLE)
          - (CAST(p.overdue_amt AS DOUBLE) + CAST(m.due_amt AS DOUBLE) - CAST(m.paid_amt AS DOUBLE))) > 0.01"""

ROLL_RATE_MATRIX = f"""WITH {CURRENT_CTES},
monthly AS (SELECT loan_id, snapshot_date, {_BUCKET} AS bucket FROM current
            WHERE day(snapshot_date) = 1 AND snapshot_date BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'),
pairs AS (SELECT f.bucket AS from_bucket, t.bucket AS to_bucket FROM monthly f JOIN monthly t
          ON t.loan_id = f.loan_id AND t.snapshot_date = CAST(f.snapshot_date + INTERVAL 1 MONTH AS DATE)),
counts AS (SELECT from_bucket, to_bucket, count(*) AS loans FROM pairs GROUP BY 1, 2)
SELECT from_bucket, to_bucket, loans, loans / sum(loans) OVER (PARTITION BY from_bucket) AS share FROM counts"""

LEDGER_DUPLICATE_AUDIT = f"""
WITH versions AS (SELECT {_RAW}, count(*) AS copies FROM lms_loan_daily GROUP BY ALL),
per_loan AS (SELECT snapshot_date, loan_id, sum(copies) AS rows, count(*) AS versions FROM versions GROUP BY 1, 2)
SELECT snapshot_date, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(versions) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE loan_id IS NOT NULL AND versions >= 2) AS conflicting_keys
FROM per_loan GROUP BY 1"""

LOAN_CUSTOMER_CONFLICTS = """
SELECT loan_id, CAST(count(DISTINCT Customer_ID) AS INTEGER) AS n_ids,
       list_sort(list(DISTINCT Customer_ID)) AS customer_ids
FROM lms_loan_daily WHERE loan_id IS NOT NULL AND Customer_ID IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT Customer_ID) >= 2"""

CUSTOMER_KEY_VARIANTS = r"""
WITH k AS (SELECT upper(regexp_replace(Customer_ID, '^\s+|\s+$', '', 'g')) AS norm_key, Customer_ID
           FROM lms_loan_daily WHERE Customer_ID IS NOT NULL)
SELECT norm_key, list_sort(list(DISTINCT Customer_ID)) AS variants, count(*) AS rows
FROM k WHERE length(norm_key) > 0 GROUP BY 1 HAVING count(DISTINCT Customer_ID) >= 2"""

LOAN_PANEL_GAPS = """
WITH monthly AS (SELECT DISTINCT loan_id, CAST(snapshot_date AS DATE) AS month FROM lms_loan_daily
                 WHERE loan_id IS NOT NULL AND snapshot_date = CAST(CAST(snapshot_date AS DATE) AS TIMESTAMP)
                   AND day(snapshot_date) = 1),
bounds AS (SELECT loan_id, min(month) AS first, max(month) AS last FROM monthly GROUP BY 1),
inner_months AS (SELECT loan_id, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month
                 FROM bounds)
SELECT i.loan_id, i.month AS missing_date FROM inner_months i, bounds b
WHERE b.loan_id = i.loan_id AND i.month > b.first AND i.month < b.last
  AND NOT EXISTS (SELECT 1 FROM monthly m WHERE m.loan_id = i.loan_id AND m.month = i.month)"""

LATE_ROW_REPORT = """
SELECT CAST(snapshot_date AS DATE) AS snapshot_date, count(*) AS rows,
       count(*) FILTER (WHERE extracted_at > snapshot_date + INTERVAL 3 DAY) AS late_rows,
       max(epoch_us(extracted_at) - epoch_us(snapshot_date)) / 86400000000.0 AS max_lag_days
FROM lms_loan_daily
WHERE snapshot_date = CAST(CAST(snapshot_date AS DATE) AS TIMESTAMP) AND day(snapshot_date) = 1
GROUP BY 1"""

_DATE_TEXT = "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'"


def _parse_text(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_DATE_TEXT}) THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"


RUN_REQUEST_DATES = f"""
WITH parsed AS (
  SELECT request_id, kind, {_parse_text('start_arg')} AS s, {_parse_text('end_arg')} AS e,
         CAST(dpd AS VARCHAR) || 'dpd_' || CAST(mob AS VARCHAR) || 'mob' AS label_def
  FROM run_requests),
resolved AS (
  SELECT request_id, label_def,
         CASE WHEN kind = 'one_date' AND s IS NOT NULL THEN [s]
              WHEN kind = 'backfill' AND s IS NOT NULL AND e IS NOT NULL THEN
                   CASE WHEN CAST(date_trunc('month', s) AS DATE) <= e
                        THEN list_transform(generate_series(CAST(date_trunc('month', s) AS DATE), e, INTERVAL 1 MONTH),
                                            lambda x: CAST(x AS DATE))
                        ELSE [] END
         END AS dates
  FROM parsed)
SELECT CAST(request_id AS BIGINT) AS request_id, CAST(unnest(dates) AS DATE) AS snapshot_date, 'ok' AS status, label_def
FROM resolved WHERE len(dates) > 0
UNION ALL
SELECT CAST(request_id AS BIGINT), CAST(NULL AS DATE),
       CASE WHEN dates IS NULL THEN 'rejected' ELSE 'no_dates' END, label_def
FROM resolved WHERE dates IS NULL OR len(dates) = 0"""

_NUMERIC_FAIL = "CASE WHEN length(trim({c})) > 0 AND {parsed} IS NULL THEN '{c}' END"

LEDGER_QUARANTINE = """
WITH checked AS (
  SELECT *, list_sort(list_filter([{checks}], lambda x: x IS NOT NULL)) AS bad_columns FROM lms_loan_daily)
SELECT * FROM checked WHERE len(bad_columns) > 0""".replace(
    "{checks}",
    ", ".join(
        [_NUMERIC_FAIL.format(c=c, parsed=f"TRY_CAST(trim({c}) AS DECIMAL(38,9))") for c in ("tenure", "installment_num")]
        + [
            _NUMERIC_FAIL.format(c=c, parsed=f"TRY_CAST(trim({c}) AS FLOAT)")
            for c in ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")
        ]
        + [_NUMERIC_FAIL.format(c="loan_start_date", parsed=_parse_text("trim(loan_start_date)"))]
        + ["CASE WHEN snapshot_date IS NULL THEN 'snapshot_date' END"]
    ),
)

APPROX_HEAVY_CUSTOMERS = """
SELECT Customer_ID, CAST(count(*) AS DOUBLE) AS rows FROM lms_loan_daily WHERE Customer_ID IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM lms_loan_daily)"""

INCREMENTAL_SNAPSHOT_REFRESH = f"""WITH touched AS (
  SELECT DISTINCT snapshot_date FROM lms_loan_daily
  WHERE extracted_at > TIMESTAMP '2024-06-30 00:00:00' AND {_MIDNIGHT}),
{silver_ctes('snapshot_date IN (SELECT snapshot_date FROM touched)')}
SELECT * FROM silver"""

ONE_DATE_INGEST = SNAPSHOT_FILTER
CSV_SNAPSHOT_SCAN = SNAPSHOT_FILTER
CSV_SNAPSHOT_SINK = SNAPSHOT_FILTER
CSV_SCAN = f"SELECT {_RAW} FROM lms_loan_daily"
PARQUET_SNAPSHOT_SCAN = SILVER_LOAN_TABLE
PARQUET_SNAPSHOT_SINK = SILVER_LOAN_TABLE
BACKFILL_RESTART = MONTHLY_BACKFILL
STREAMING_BRONZE_INGEST = f"SELECT {_RAW} FROM lms_loan_daily WHERE {_MIDNIGHT}"
STREAMING_SILVER_ROWS = f"WITH {MIDNIGHT_SILVER_CTES} SELECT * FROM silver"
STREAMING_LABEL_UPDATES = f"WITH {MIDNIGHT_SILVER_CTES} SELECT {_GOLD_SELECT} FROM silver WHERE mob = 6"
STREAMING_SNAPSHOT_COUNTS = "SELECT snapshot_date, count(*) AS rows FROM lms_loan_daily GROUP BY 1"
STREAMING_RESTATEMENT_MERGE = LEDGER_RESTATEMENT_MERGE
STREAMING_LATEST_LOAN_STATE = LATEST_LOAN_STATE

LABEL_STABILITY = (
    "WITH "
    + silver_ctes(f"loan_id IS NOT NULL AND {_MIDNIGHT}")
    + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extracted_at) AS first_rank,
            row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extracted_at DESC) AS last_rank
  FROM silver
  WHERE day(snapshot_date) = 1 AND snapshot_date BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'),
pairs AS (
  SELECT f.snapshot_date,
         CASE WHEN f.mob = 6 THEN CASE WHEN f.dpd >= 30 THEN 1 ELSE 0 END END AS first_label,
         CASE WHEN c.mob = 6 THEN CASE WHEN c.dpd >= 30 THEN 1 ELSE 0 END END AS current_label
  FROM ranked f JOIN ranked c ON f.loan_id = c.loan_id AND f.snapshot_date = c.snapshot_date
  WHERE f.first_rank = 1 AND c.last_rank = 1)
SELECT snapshot_date, count(first_label) AS first_labels, count(current_label) AS current_labels,
       count(*) FILTER (WHERE first_label IS NOT NULL AND current_label IS NOT NULL AND first_label <> current_label)
         AS changed,
       count(*) FILTER (WHERE first_label IS NULL AND current_label IS NOT NULL) AS appeared,
       count(*) FILTER (WHERE first_label IS NOT NULL AND current_label IS NULL) AS disappeared
FROM pairs GROUP BY snapshot_date
HAVING count(first_label) > 0 OR count(current_label) > 0"""
)

ARREARS_ROLL_FORWARD = f"""WITH {CURRENT_CTES},
monthly AS (SELECT * FROM current WHERE day(snapshot_date) = 1
            AND snapshot_date BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'),
paired AS (
  SELECT m.snapshot_date, CAST(p.overdue_amt AS DOUBLE) AS opening, CAST(m.due_amt AS DOUBLE) AS due,
         CAST(m.paid_amt AS DOUBLE) AS paid, CAST(m.overdue_amt AS DOUBLE) AS closing
  FROM monthly m JOIN monthly p
    ON p.loan_id = m.loan_id AND p.snapshot_date = CAST(m.snapshot_date - INTERVAL 1 MONTH AS DATE))
SELECT snapshot_date, count(*) AS loans, sum(opening) AS opening_arrears, sum(due) AS due, sum(paid) AS paid,
       sum(closing) AS closing_arrears, sum(closing) - (sum(opening) + sum(due) - sum(paid)) AS unexplained
FROM paired GROUP BY snapshot_date"""

VINTAGE_ROLL_RATES = f"""WITH {CURRENT_CTES},
monthly AS (SELECT loan_id, snapshot_date, CAST(date_trunc('month', loan_start_date) AS DATE) AS vintage,
                   {_BUCKET} AS bucket
            FROM current
            WHERE day(snapshot_date) = 1 AND snapshot_date BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'),
pairs AS (SELECT t.vintage, f.bucket AS from_bucket, t.bucket AS to_bucket FROM monthly f JOIN monthly t
          ON t.loan_id = f.loan_id AND t.snapshot_date = CAST(f.snapshot_date + INTERVAL 1 MONTH AS DATE)
          WHERE t.vintage IS NOT NULL),
counts AS (SELECT vintage, from_bucket, to_bucket, count(*) AS loans FROM pairs GROUP BY 1, 2, 3)
SELECT vintage, from_bucket, to_bucket, loans,
       loans / sum(loans) OVER (PARTITION BY vintage, from_bucket) AS share
FROM counts"""

COHORT_LOSS_CURVES = f"""WITH {CURRENT_CTES},
loans AS (SELECT loan_id, CAST(date_trunc('month', min(loan_start_date)) AS DATE) AS vintage,
                 CAST(max(loan_amt) AS DOUBLE) AS principal FROM current GROUP BY 1),
totals AS (SELECT vintage, sum(principal) AS principal FROM loans WHERE vintage IS NOT NULL GROUP BY 1),
lost AS (SELECT vintage, mob, CAST(balance AS DOUBLE) AS balance
         FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS n FROM current WHERE dpd >= 90)
         JOIN loans USING (loan_id) WHERE n = 1),
grid AS (SELECT DISTINCT vintage, mob FROM current JOIN loans USING (loan_id) WHERE vintage IS NOT NULL),
summed AS (SELECT g.vintage, g.mob, coalesce(sum(l.balance), 0) AS lost_balance
           FROM grid g LEFT JOIN lost l ON l.vintage = g.vintage AND l.mob <= g.mob GROUP BY 1, 2)
SELECT vintage, mob, principal, lost_balance, lost_balance / nullif(principal, 0) AS loss_share
FROM summed JOIN totals USING (vintage)"""

LOSS_PROVISION_MATRIX = f"""WITH {CURRENT_CTES},
bucketed AS (SELECT *, {_BUCKET} AS bucket FROM current),
bad AS (SELECT DISTINCT loan_id FROM current
        WHERE dpd >= 90 AND snapshot_date BETWEEN DATE '2023-12-01' AND DATE '2024-12-01'),
past AS (SELECT bucket, count(*) AS past_loans, count(bad.loan_id) / count(*) AS default_rate
         FROM bucketed LEFT JOIN bad USING (loan_id) WHERE snapshot_date = DATE '2023-12-01' GROUP BY 1),
now AS (SELECT bucket, count(*) AS loans, sum(CAST(balance AS DOUBLE)) AS balance
        FROM bucketed WHERE snapshot_date = DATE '2024-12-01' GROUP BY 1)
SELECT bucket, loans, balance, coalesce(past_loans, 0) AS past_loans, default_rate, balance * default_rate AS provision
FROM now LEFT JOIN past USING (bucket)"""

BACKFILL_ROW_COUNTS = f"""WITH months AS (
  SELECT CAST(unnest(generate_series(DATE '{DEFAULT_START}', DATE '{DEFAULT_END}', INTERVAL 1 MONTH)) AS DATE) AS snapshot_date),
held AS (SELECT CAST(snapshot_date AS DATE) AS snapshot_date, count(*) AS n,
                count(*) FILTER (WHERE coalesce({_int('installment_num')}, 0) = 6) AS labels
         FROM lms_loan_daily WHERE {_MIDNIGHT} GROUP BY 1)
SELECT snapshot_date, CAST(coalesce(sum(n), 0) AS BIGINT) AS source_rows, CAST(coalesce(sum(n), 0) AS BIGINT) AS bronze_rows,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS silver_rows, CAST(coalesce(sum(labels), 0) AS BIGINT) AS label_rows
FROM months LEFT JOIN held USING (snapshot_date) GROUP BY ROLLUP (snapshot_date)"""

BORROWER_RESOLUTION = r"""WITH RECURSIVE
keyed AS (SELECT DISTINCT loan_id, nullif(upper(regexp_replace(Customer_ID, '^\s+|\s+$', '', 'g')), '') AS key
          FROM lms_loan_daily WHERE loan_id IS NOT NULL),
links AS (SELECT DISTINCT a.key AS a, b.key AS b FROM keyed a JOIN keyed b USING (loan_id) WHERE a.key <> b.key),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
roots AS (SELECT a AS key, min(b) AS root FROM reached GROUP BY 1),
named AS (SELECT loan_id, min(coalesce(least(root, key), key)) AS borrower_id FROM keyed LEFT JOIN roots USING (key) GROUP BY 1)
SELECT loan_id, borrower_id,
       CASE WHEN borrower_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY borrower_id) END AS borrower_loans
FROM named"""

LEDGER_VERSION_HISTORY = (
    "WITH "
    + silver_ctes(f"loan_id IS NOT NULL AND {_MIDNIGHT}", "(SELECT DISTINCT * FROM lms_loan_daily)")
    + """,
times AS (SELECT loan_id, snapshot_date, extracted_at,
                 CAST(row_number() OVER w AS INTEGER) AS version, lead(extracted_at) OVER w AS valid_to
          FROM (SELECT DISTINCT loan_id, snapshot_date, extracted_at FROM silver)
          WINDOW w AS (PARTITION BY loan_id, snapshot_date ORDER BY extracted_at))
SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance,
       snapshot_date, mob, installments_missed, first_missed_date, dpd, version, extracted_at AS valid_from, valid_to
FROM silver JOIN times USING (loan_id, snapshot_date, extracted_at)"""
)

DEFAULT_SURVIVAL_CURVES = f"""WITH {CURRENT_CTES},
loans AS (SELECT loan_id, CAST(date_trunc('month', min(loan_start_date)) AS DATE) AS vintage,
                 min(mob) FILTER (WHERE dpd >= 30) AS default_mob, max(mob) AS last_mob, max(tenure) AS term
          FROM current GROUP BY 1),
grid AS (SELECT DISTINCT vintage, mob FROM current JOIN loans USING (loan_id) WHERE vintage IS NOT NULL),
risks AS (
  SELECT g.vintage, g.mob,
         count(*) FILTER (WHERE coalesce(default_mob, CASE WHEN last_mob < term THEN last_mob END, g.mob) >= g.mob) AS at_risk,
         count(*) FILTER (WHERE default_mob = g.mob) AS defaults
  FROM grid g JOIN loans l ON l.vintage = g.vintage GROUP BY 1, 2)
SELECT vintage, mob, at_risk, defaults, product(1 - defaults / at_risk) OVER (PARTITION BY vintage ORDER BY mob) AS survival
FROM risks WHERE at_risk > 0"""

MISSING_OBSERVATION_ALERTS = f"""WITH {silver_ctes(f"loan_id IS NOT NULL AND {_MIDNIGHT} AND day(snapshot_date) = 1")},
punctual AS (SELECT * FROM silver WHERE extracted_at <= snapshot_date + INTERVAL 3 DAY),
expected AS (SELECT DISTINCT loan_id, CAST(snapshot_date + INTERVAL 1 MONTH AS DATE) AS missing_date FROM punctual WHERE mob < tenure)
SELECT loan_id, missing_date FROM expected e
WHERE missing_date + INTERVAL 3 DAY < (SELECT max(extracted_at) FROM lms_loan_daily)
  AND NOT EXISTS (SELECT 1 FROM punctual p WHERE p.loan_id = e.loan_id AND p.snapshot_date = e.missing_date)"""

_DRIFTING = ["tenure", "installment_num", "loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance", "dpd"]
_VALUES = " UNION ALL ".join(f"SELECT '{c}' AS column_name, snapshot_date, CAST({c} AS DOUBLE) AS value FROM silver WHERE {c} IS NOT NULL" for c in _DRIFTING)

SNAPSHOT_DRIFT = f"""WITH {RANGE_SILVER_CTES},
shown AS ({_VALUES}),
sides AS (SELECT column_name, snapshot_date, value, 1 AS own FROM shown
          UNION ALL SELECT column_name, CAST(snapshot_date + INTERVAL 1 MONTH AS DATE), value, 0 FROM shown),
running AS (SELECT column_name, snapshot_date, sum(own) OVER upto AS now, sum(1 - own) OVER upto AS earlier,
                   sum(own) OVER whole AS all_now, sum(1 - own) OVER whole AS all_earlier
            FROM sides WINDOW upto AS (PARTITION BY column_name, snapshot_date ORDER BY value),
                              whole AS (PARTITION BY column_name, snapshot_date))
SELECT column_name, snapshot_date, max(abs(now / all_now - earlier / all_earlier)) AS shift
FROM running WHERE all_now > 0 AND all_earlier > 0 GROUP BY 1, 2"""

RETENTION_PURGE = rf"""WITH borrowers AS ({BORROWER_RESOLUTION}),
named AS (SELECT loan_id, coalesce('key ' || borrower_id, 'loan ' || loan_id) AS borrower FROM borrowers),
ledger AS (SELECT loan_id, nullif(upper(regexp_replace(Customer_ID, '^\s+|\s+$', '', 'g')), '') AS key, snapshot_date,
                  coalesce({_int('installment_num')}, 0) AS mob FROM lms_loan_daily),
key_names AS (SELECT DISTINCT key, borrower FROM ledger JOIN named USING (loan_id) WHERE key IS NOT NULL),
owned AS (SELECT l.*, CASE WHEN l.loan_id IS NOT NULL THEN n.borrower ELSE k.borrower END AS borrower
          FROM ledger l LEFT JOIN named n USING (loan_id) LEFT JOIN key_names k USING (key)),
expired AS (SELECT borrower, coalesce(max(snapshot_date) < TIMESTAMP '2024-01-01', true) AS gone FROM owned WHERE borrower IS NOT NULL GROUP BY 1),
held AS (SELECT CAST(snapshot_date AS DATE) AS day, mob, coalesce(gone, false) AS gone FROM owned LEFT JOIN expired USING (borrower) WHERE {DEFAULT_RANGE}),
months AS (SELECT CAST(unnest(generate_series(DATE '{DEFAULT_START}', DATE '{DEFAULT_END}', INTERVAL 1 MONTH)) AS DATE) AS snapshot_date),
layers AS (SELECT unnest(['bronze', 'silver', 'gold']) AS layer)
SELECT layer, snapshot_date, count(*) FILTER (WHERE gone) AS deleted, count(*) FILTER (WHERE NOT gone) AS kept
FROM months CROSS JOIN layers LEFT JOIN held ON day = snapshot_date AND (layer <> 'gold' OR mob = 6) GROUP BY 1, 2"""

_KEY = r"nullif(upper(regexp_replace(Customer_ID, '^\s+|\s+$', '', 'g')), '')"

LABEL_TRAINING_SET = f"""WITH {CURRENT_CTES},
starts AS (SELECT loan_id, min(loan_start_date) AS start_date FROM current GROUP BY 1),
labels AS (SELECT loan_id, snapshot_date, start_date, {_KEY} AS key, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label
           FROM current JOIN starts USING (loan_id)
           WHERE mob = 6 AND day(snapshot_date) = 1 AND start_date IS NOT NULL
             AND snapshot_date BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'
           QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date DESC) = 1),
keyed AS (SELECT *, {_KEY} AS key FROM silver),
asked AS (SELECT DISTINCT key, start_date FROM labels),
known AS (SELECT a.key, a.start_date, r.loan_id, r.snapshot_date, r.dpd, r.balance, r.key AS own_key
          FROM asked a JOIN (SELECT DISTINCT key, loan_id FROM keyed) p ON p.key = a.key
          JOIN keyed r ON r.loan_id = p.loan_id AND r.extracted_at < a.start_date
          QUALIFY row_number() OVER (PARTITION BY a.key, a.start_date, r.loan_id, r.snapshot_date ORDER BY r.extracted_at DESC) = 1),
loans AS (SELECT key, start_date, loan_id, max(dpd) AS worst, arg_max(CAST(balance AS DOUBLE), snapshot_date) AS balance
          FROM known WHERE own_key = key GROUP BY 1, 2, 3),
past AS (SELECT key, start_date, count(*) AS past_loans, max(worst) AS worst_dpd, sum(balance) AS past_balance FROM loans GROUP BY 1, 2)
SELECT loan_id, snapshot_date, start_date, coalesce(past_loans, 0) AS past_loans, worst_dpd, coalesce(past_balance, 0) AS past_balance, label
FROM labels LEFT JOIN past USING (key, start_date)"""
