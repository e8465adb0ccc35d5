"""Reference SQL (DuckDB dialect) of the queries whose result SQL can state exactly.

Each statement reads the input tables as views named after them and returns
the query's columns with the query's types. The shared steps (clean headers,
parsed and flagged transactions, the paid triangle) are common table
expressions, composed below; tests compare every query with its statement.
"""

from __future__ import annotations

VALUATION = "DATE '2025-12-31'"

# One header per claim: latest load, then greatest close date, status, report
# date, group (NULLs lowest); a missing group labelled, a missing report date
# imputed from the median lag of the account and group, else of the account.
CLEAN_CLAIMS_CTE = """
reduced AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT claim_id, account_id, rating_group, accident_year, accident_date, report_date, close_date, status,
           row_number() OVER (PARTITION BY claim_id ORDER BY _loaded_at DESC NULLS LAST, close_date DESC NULLS LAST,
             status DESC NULLS LAST, report_date DESC NULLS LAST, rating_group DESC NULLS LAST,
             account_id DESC NULLS LAST, accident_year DESC NULLS LAST, accident_date DESC NULLS LAST) AS rn
    FROM claims_header) WHERE rn = 1
),
lags AS (
  SELECT account_id, rating_group, datediff('day', accident_date, report_date) AS lag
  FROM reduced WHERE report_date IS NOT NULL
),
median_group AS (
  SELECT account_id, rating_group, CAST(round_even(quantile_cont(lag, 0.5), 0) AS INTEGER) AS m
  FROM lags WHERE rating_group IS NOT NULL GROUP BY account_id, rating_group
),
median_account AS (
  SELECT account_id, CAST(round_even(quantile_cont(lag, 0.5), 0) AS INTEGER) AS m FROM lags GROUP BY account_id
),
clean_claims AS (
  SELECT r.claim_id, r.account_id, coalesce(r.rating_group, 'Unclassified') AS rating_group,
         r.rating_group IS NULL AS rating_group_was_missing, r.accident_year, r.accident_date,
         CASE WHEN r.report_date IS NOT NULL THEN r.report_date
              ELSE CAST(r.accident_date + coalesce(g.m, a.m) AS DATE) END AS report_date,
         (r.report_date IS NULL AND coalesce(g.m, a.m) IS NOT NULL) AS report_date_was_imputed,
         r.close_date, r.status
  FROM reduced r
  LEFT JOIN median_group g ON r.account_id = g.account_id AND r.rating_group = g.rating_group
  LEFT JOIN median_account a ON r.account_id = a.account_id
)"""

# Raw transactions with the parsed amount and the duplicate rank.
PARSED_CTE = r"""
parsed AS (
  SELECT transaction_id, claim_id, transaction_date, transaction_type, amount AS amount_raw,
         CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(amount AS DECIMAL(18,2)) END
           AS amount_numeric,
         _loaded_at, _source_file,
         CAST(row_number() OVER (PARTITION BY claim_id, transaction_date, transaction_type, amount
                                 ORDER BY transaction_id) AS INTEGER) AS dedup_rank
  FROM claims_transactions
)"""

FLAGGED_CTE = f"""
flags AS (
  SELECT p.transaction_id, p.claim_id, p.transaction_date, p.transaction_type, p.amount_raw, p.amount_numeric,
         p.dedup_rank, c.account_id, c.rating_group, c.accident_year, c.report_date AS header_report_date,
         c.claim_id IS NULL AS is_orphan,
         p.amount_numeric IS NULL AS is_non_numeric,
         coalesce(p.transaction_type = 'Payment' AND p.amount_numeric <= 0, false) AS is_negative_or_zero_payment,
         (p.transaction_date IS NULL OR p.transaction_date > {VALUATION}
           OR coalesce(p.transaction_date < c.report_date, false)) AS is_date_out_of_bounds,
         p.dedup_rank > 1 AS is_duplicate
  FROM parsed p LEFT JOIN clean_claims c ON p.claim_id = c.claim_id
),
flagged AS (
  SELECT *, NOT (is_orphan OR is_non_numeric OR is_negative_or_zero_payment OR is_date_out_of_bounds OR is_duplicate)
    AS is_valid
  FROM flags
),
valid AS (
  SELECT transaction_id, claim_id, account_id, rating_group, accident_year, transaction_date, transaction_type,
         amount_numeric AS amount
  FROM flagged WHERE is_valid
)"""

TRIANGLE_CTE = """
pay_years AS (
  SELECT account_id, rating_group, accident_year, greatest(year(transaction_date), accident_year, 2020) AS pay_year,
         sum(amount) AS paid
  FROM valid WHERE transaction_type = 'Payment' GROUP BY ALL
),
cells AS (
  SELECT b.account_id, b.rating_group, b.accident_year, e.eval_year, sum(b.paid) AS cumulative_paid
  FROM pay_years b CROSS JOIN generate_series(2020, 2025) AS e(eval_year)
  WHERE e.eval_year >= b.pay_year AND e.eval_year <= least(2025, b.accident_year + 5)
  GROUP BY ALL
),
paid_triangle AS (
  SELECT account_id, rating_group, accident_year, CAST((eval_year - accident_year + 1) * 12 AS INTEGER) AS dev_age_months,
         CAST(cumulative_paid - coalesce(lag(cumulative_paid) OVER (
           PARTITION BY account_id, rating_group, accident_year ORDER BY eval_year), 0) AS DECIMAL(28,2))
           AS incremental_paid,
         CAST(cumulative_paid AS DECIMAL(28,2)) AS cumulative_paid
  FROM cells
),
assumed_triangle AS (
  SELECT * FROM paid_triangle WHERE rating_group IN (SELECT rating_group FROM assumptions_by_group)
)"""

HANDLERS_CTE = """
pools AS (
  SELECT assigned_rating_group AS rating_group, list_sort(list(handler_id)) AS pool
  FROM claims_handlers WHERE role = 'Claims Handler' AND assigned_rating_group IS NOT NULL GROUP BY ALL
),
handlers AS (
  SELECT c.claim_id,
         p.pool[CAST((('0x' || substr(md5(c.claim_id), 1, 8))::UBIGINT % len(p.pool)) AS BIGINT) + 1] AS handler_id
  FROM clean_claims c JOIN pools p ON c.rating_group = p.rating_group
)"""


def with_steps(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


CHECK_UNIQUE_CLAIMS = """
SELECT claim_id, count(*) AS n FROM claims_header GROUP BY claim_id HAVING count(*) > 1
"""

NULL_FIELD_CHECKS = """
SELECT 'claims_header' AS table_name, 'rating_group' AS column_name, claim_id AS key
FROM claims_header WHERE rating_group IS NULL
UNION ALL
SELECT 'claims_header', 'report_date', claim_id FROM claims_header WHERE report_date IS NULL
UNION ALL
SELECT 'earned_premium', 'earned_premium_000', account_id || '-' || CAST(accident_year AS VARCHAR) || '-' || rating_group
FROM earned_premium WHERE earned_premium_000 IS NULL
"""

ALLOWED_VALUE_CHECKS = """
SELECT 'claims_header' AS table_name, 'rating_group' AS column_name, claim_id AS key, rating_group AS value
FROM claims_header WHERE rating_group IS NOT NULL AND rating_group NOT IN ('A', 'B', 'C')
UNION ALL
SELECT 'claims_header', 'status', claim_id, status
FROM claims_header WHERE status IS NOT NULL AND status NOT IN ('Open', 'Closed')
UNION ALL
SELECT 'claims_transactions', 'transaction_type', transaction_id, transaction_type
FROM claims_transactions WHERE transaction_type IS NOT NULL AND transaction_type NOT IN ('Payment', 'CaseReserveEstimate')
"""

RANGE_CHECKS = (
    with_steps(PARSED_CTE)
    + """
SELECT 'earned_premium' AS table_name, 'earned_premium_000' AS column_name,
       account_id || '-' || CAST(accident_year AS VARCHAR) || '-' || rating_group AS key,
       CAST(earned_premium_000 AS DOUBLE) AS value
FROM earned_premium WHERE earned_premium_000 <= 0
UNION ALL
SELECT 'rate_changes', 'rate_change', account_id || '-' || CAST(accident_year AS VARCHAR) || '-' || rating_group,
       CAST(rate_change AS DOUBLE)
FROM rate_changes WHERE rate_change < -0.25 OR rate_change > 0.25
UNION ALL
SELECT 'claims_transactions', 'amount', transaction_id, CAST(amount_numeric AS DOUBLE)
FROM parsed WHERE transaction_type = 'Payment' AND amount_numeric <= 0
"""
)

NUMERIC_AMOUNT_CHECK = r"""
SELECT transaction_id, amount FROM claims_transactions
WHERE amount IS NOT NULL AND NOT regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?')
"""

ORPHAN_TRANSACTION_CHECK = """
SELECT transaction_id, claim_id FROM claims_transactions t
WHERE NOT EXISTS (SELECT 1 FROM claims_header h WHERE h.claim_id = t.claim_id)
"""

TRANSACTION_DATE_BOUNDS_CHECK = f"""
SELECT t.transaction_id, t.claim_id, t.transaction_date
FROM claims_transactions t
JOIN (SELECT claim_id, max(report_date) AS latest_report FROM claims_header GROUP BY claim_id) h
  ON t.claim_id = h.claim_id
WHERE t.transaction_date > {VALUATION} OR coalesce(t.transaction_date < h.latest_report, false)
"""

DUPLICATE_TRANSACTION_GROUPS = """
SELECT claim_id, transaction_date, transaction_type, amount, count(*) AS n,
       list_sort(list(transaction_id)) AS transaction_ids
FROM claims_transactions GROUP BY claim_id, transaction_date, transaction_type, amount HAVING count(*) > 1
"""

STAGE_TABLES = """
SELECT claim_id, account_id, rating_group, accident_year, accident_date, report_date, close_date, status
FROM claims_header
"""

PARSE_AMOUNTS = (
    with_steps(PARSED_CTE)
    + """
SELECT transaction_id, claim_id, transaction_date, transaction_type, amount_raw, amount_numeric, _loaded_at, _source_file
FROM parsed
"""
)

RANK_DUPLICATES = (
    with_steps(PARSED_CTE)
    + """
SELECT transaction_id, claim_id, transaction_date, transaction_type, amount_raw AS amount, dedup_rank FROM parsed
"""
)

CLEAN_CLAIMS = with_steps(CLEAN_CLAIMS_CTE) + "SELECT * FROM clean_claims\n"

FLAG_TRANSACTIONS = with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE) + "SELECT * FROM flagged\n"

VALID_TRANSACTIONS = with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE) + "SELECT * FROM valid\n"

QUARANTINE_TRANSACTIONS = (
    with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE)
    + """
SELECT transaction_id, claim_id, transaction_date, transaction_type, amount_raw, rules_triggered,
       rules_triggered[1] AS rule_name
FROM (
  SELECT *, list_filter([
      CASE WHEN is_orphan THEN 'orphan_claim_id' END,
      CASE WHEN is_non_numeric THEN 'non_numeric_amount' END,
      CASE WHEN is_negative_or_zero_payment THEN 'negative_or_zero_payment' END,
      CASE WHEN is_date_out_of_bounds THEN 'date_out_of_bounds' END,
      CASE WHEN is_duplicate THEN 'duplicate_transaction' END], lambda x: x IS NOT NULL) AS rules_triggered
  FROM flagged WHERE NOT is_valid)
"""
)

PREMIUM_RATES_CTE = """
prem AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT account_id, accident_year, rating_group, earned_premium_000,
           row_number() OVER (PARTITION BY account_id, accident_year, rating_group
                              ORDER BY _loaded_at DESC NULLS LAST, earned_premium_000 DESC NULLS LAST) AS rn
    FROM earned_premium) WHERE rn = 1
),
rate AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT account_id, accident_year, rating_group, rate_change,
           row_number() OVER (PARTITION BY account_id, accident_year, rating_group
                              ORDER BY _loaded_at DESC NULLS LAST, rate_change DESC NULLS LAST) AS rn
    FROM rate_changes) WHERE rn = 1
),
cells AS (
  SELECT coalesce(p.account_id, r.account_id) AS account_id, coalesce(p.accident_year, r.accident_year) AS accident_year,
         coalesce(p.rating_group, r.rating_group) AS rating_group, p.earned_premium_000, r.rate_change
  FROM prem p FULL JOIN rate r
    ON p.account_id = r.account_id AND p.accident_year = r.accident_year AND p.rating_group = r.rating_group
),
premium_rates AS (
SELECT account_id, accident_year, rating_group,
       CAST(CASE WHEN earned_premium_000 IS NULL THEN
         (lag(earned_premium_000) OVER w + lead(earned_premium_000) OVER w) / 2
         ELSE earned_premium_000 END AS DECIMAL(18,4)) AS earned_premium_000,
       earned_premium_000 IS NULL AS earned_premium_was_missing,
       CAST(CASE WHEN rate_change IS NOT NULL AND NOT (rate_change BETWEEN -0.25 AND 0.25) THEN rate_change / 100
            ELSE rate_change END AS DECIMAL(18,8)) AS rate_change,
       coalesce(rate_change IS NOT NULL AND NOT (rate_change BETWEEN -0.25 AND 0.25), false) AS rate_change_was_corrected
FROM cells
WINDOW w AS (PARTITION BY account_id, rating_group ORDER BY accident_year)
),
rate_index AS (
  SELECT *, product(1.0 + CAST(rate_change AS DOUBLE)) OVER (PARTITION BY account_id, rating_group ORDER BY accident_year
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_rate_index
  FROM premium_rates
)"""

CLEAN_PREMIUM_RATES = with_steps(PREMIUM_RATES_CTE) + "SELECT * FROM premium_rates\n"

ASSIGN_HANDLERS = with_steps(CLEAN_CLAIMS_CTE, HANDLERS_CTE) + "SELECT claim_id, handler_id FROM handlers\n"

CLAIM_PAID = (
    with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE)
    + """
SELECT claim_id, CAST(sum(amount) AS DECIMAL(28,2)) AS cumulative_paid, count(*) AS payment_count
FROM valid WHERE transaction_type = 'Payment' GROUP BY claim_id
"""
)

LATEST_CASE_RESERVE_CTE = """
latest_cre AS (
  SELECT claim_id, latest_case_reserve FROM (
    SELECT claim_id, CAST(amount AS DECIMAL(18,2)) AS latest_case_reserve,
           row_number() OVER (PARTITION BY claim_id ORDER BY transaction_date DESC, transaction_id DESC, amount DESC) AS rn
    FROM valid WHERE transaction_type = 'CaseReserveEstimate') WHERE rn = 1
)"""

LATEST_CASE_RESERVE = with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE, LATEST_CASE_RESERVE_CTE) + "SELECT * FROM latest_cre\n"

CLAIM_FACT_CTE = """
paid AS (
  SELECT claim_id, sum(amount) AS cumulative_paid, count(*) AS payment_count
  FROM valid WHERE transaction_type = 'Payment' GROUP BY claim_id
),
claim_fact AS (
  SELECT c.*, CAST(coalesce(p.cumulative_paid, 0) AS DECIMAL(28,2)) AS cumulative_paid,
         CAST(coalesce(p.payment_count, 0) AS BIGINT) AS payment_count,
         CAST(coalesce(l.latest_case_reserve, 0) AS DECIMAL(18,2)) AS latest_case_reserve,
         CAST(12 * (2025 - year(c.accident_date)) + (12 - month(c.accident_date))
              - CASE WHEN 31 < day(c.accident_date) THEN 1 ELSE 0 END AS INTEGER) AS dev_age_months_at_valuation,
         h.handler_id
  FROM clean_claims c
  LEFT JOIN paid p ON c.claim_id = p.claim_id
  LEFT JOIN latest_cre l ON c.claim_id = l.claim_id
  LEFT JOIN handlers h ON c.claim_id = h.claim_id
)"""

CLAIM_FACT = (
    with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE, LATEST_CASE_RESERVE_CTE, HANDLERS_CTE, CLAIM_FACT_CTE)
    + "SELECT * FROM claim_fact\n"
)

CLAIM_DURATIONS = (
    with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE, LATEST_CASE_RESERVE_CTE, HANDLERS_CTE, CLAIM_FACT_CTE)
    + f"""
SELECT claim_id, account_id, rating_group, status,
       CAST(CASE WHEN status = 'Closed' THEN datediff('day', report_date, close_date) END AS INTEGER) AS time_to_settle_days,
       CAST(CASE WHEN status = 'Open' THEN datediff('day', report_date, {VALUATION}) END AS INTEGER) AS open_claim_age_days
FROM claim_fact
"""
)

TRANSACTION_FACT = with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE) + "SELECT * FROM valid\n"

PAID_TRIANGLE = with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE, TRIANGLE_CTE) + "SELECT * FROM paid_triangle\n"

ACCIDENT_YEAR_DIM = (
    with_steps(CLEAN_CLAIMS_CTE)
    + "SELECT DISTINCT accident_year, (2025 - accident_year + 1) >= 6 AS is_mature FROM clean_claims\n"
)

LATEST_DIAGONAL = (
    with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE, TRIANGLE_CTE)
    + """
SELECT account_id, rating_group, accident_year, max(dev_age_months) AS latest_dev_age_months,
       arg_max(cumulative_paid, dev_age_months) AS paid_to_date
FROM assumed_triangle GROUP BY ALL
"""
)

DEVELOPMENT_FACTORS = (
    with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE, TRIANGLE_CTE)
    + """
SELECT a.account_id, a.rating_group, a.dev_age_months AS age_from, b.dev_age_months AS age_to,
       CAST(sum(b.cumulative_paid) AS DOUBLE) / CAST(sum(a.cumulative_paid) AS DOUBLE) AS ldf
FROM assumed_triangle a JOIN assumed_triangle b
  ON a.account_id = b.account_id AND a.rating_group = b.rating_group AND a.accident_year = b.accident_year
 AND b.dev_age_months = a.dev_age_months + 12
GROUP BY ALL
"""
)

MATURE_YEARS = (
    with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE, TRIANGLE_CTE)
    + """
SELECT account_id, accident_year FROM (
  SELECT account_id, accident_year, dense_rank() OVER (PARTITION BY account_id ORDER BY accident_year) AS r
  FROM (SELECT DISTINCT account_id, accident_year FROM assumed_triangle))
WHERE r <= (SELECT CAST(value AS INTEGER) FROM assumptions_global WHERE parameter = 'cred_mature_years')
"""
)

LOAD_ASSUMPTIONS = """
SELECT g.rating_group, g.plan_loss_ratio, g.ext_tail_factor, g.expense_ratio,
       p.loss_trend, p.cred_full, p.cred_mature_years, p.ext_tail_lag_years, p.ext_inflation_shock,
       p.adc_attachment_pct, p.adc_exhaustion_pct, p.adc_rate_on_line
FROM assumptions_by_group g CROSS JOIN (
  SELECT max(value) FILTER (WHERE parameter = 'loss_trend') AS loss_trend,
         max(value) FILTER (WHERE parameter = 'cred_full') AS cred_full,
         max(value) FILTER (WHERE parameter = 'cred_mature_years') AS cred_mature_years,
         max(value) FILTER (WHERE parameter = 'ext_tail_lag_years') AS ext_tail_lag_years,
         max(value) FILTER (WHERE parameter = 'ext_inflation_shock') AS ext_inflation_shock,
         max(value) FILTER (WHERE parameter = 'adc_attachment_pct') AS adc_attachment_pct,
         max(value) FILTER (WHERE parameter = 'adc_exhaustion_pct') AS adc_exhaustion_pct,
         max(value) FILTER (WHERE parameter = 'adc_rate_on_line') AS adc_rate_on_line
  FROM assumptions_global) p
"""

CHECK_SINGLE_PROMOTION = """
SELECT promoted_count FROM (SELECT count(*) FILTER (WHERE coalesce(is_promoted, false)) AS promoted_count FROM run_registry)
WHERE promoted_count >= 2
"""

PROMOTED_RUN = """
SELECT CASE WHEN count(DISTINCT {'v': label}) = 1 THEN any_value(label) END AS promoted_run_label,
       CASE WHEN count(DISTINCT {'v': run_timestamp}) = 1 THEN any_value(run_timestamp) END AS promoted_run_timestamp
FROM run_registry WHERE coalesce(is_promoted, false)
"""

TRIANGLE_MATRIX = (
    with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE, TRIANGLE_CTE)
    + """
SELECT account_id, rating_group, accident_year,
       max(cumulative_paid) FILTER (WHERE dev_age_months = 12) AS cum_12,
       max(cumulative_paid) FILTER (WHERE dev_age_months = 24) AS cum_24,
       max(cumulative_paid) FILTER (WHERE dev_age_months = 36) AS cum_36,
       max(cumulative_paid) FILTER (WHERE dev_age_months = 48) AS cum_48,
       max(cumulative_paid) FILTER (WHERE dev_age_months = 60) AS cum_60,
       max(cumulative_paid) FILTER (WHERE dev_age_months = 72) AS cum_72,
       CAST(sum(incremental_paid) AS DECIMAL(38,2)) AS incremental_total
FROM assumed_triangle GROUP BY ALL
"""
)

HANDLER_WORKLOAD = (
    with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE, LATEST_CASE_RESERVE_CTE, HANDLERS_CTE, CLAIM_FACT_CTE)
    + """
SELECT f.handler_id, h.name, f.rating_group, count(*) AS claim_count,
       CAST(sum(f.cumulative_paid) AS DECIMAL(38,2)) AS total_paid
FROM claim_fact f LEFT JOIN claims_handlers h ON f.handler_id = h.handler_id
WHERE f.handler_id IS NOT NULL GROUP BY ALL ORDER BY claim_count DESC, f.handler_id
"""
)

RATE_INDEX = with_steps(PREMIUM_RATES_CTE) + "SELECT * FROM rate_index\n"

ON_LEVEL_PREMIUM = (
    with_steps(PREMIUM_RATES_CTE)
    + """
SELECT account_id, rating_group, accident_year,
       CASE WHEN earned_premium_000 IS NOT NULL THEN latest / cumulative_rate_index END AS olf,
       CASE WHEN earned_premium_000 IS NOT NULL THEN CAST(earned_premium_000 AS DOUBLE) * 1000 * (latest / cumulative_rate_index)
       END AS on_level_premium
FROM (SELECT *, max(CASE WHEN accident_year = 2025 THEN cumulative_rate_index END)
        OVER (PARTITION BY account_id, rating_group) AS latest FROM rate_index)
"""
)

PREMIUM_AND_EXPENSE = (
    with_steps(PREMIUM_RATES_CTE)
    + """
SELECT p.account_id, p.accident_year, sum(CAST(p.earned_premium_000 AS DOUBLE) * 1000) AS total_earned_premium,
       sum(CAST(p.earned_premium_000 AS DOUBLE) * 1000 * g.expense_ratio) AS total_expense_booked
FROM premium_rates p JOIN assumptions_by_group g ON p.rating_group = g.rating_group
GROUP BY p.account_id, p.accident_year
"""
)

_FACT_CTES = (CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE, LATEST_CASE_RESERVE_CTE, HANDLERS_CTE, CLAIM_FACT_CTE)

OPEN_CLAIM_AGING = (
    with_steps(*_FACT_CTES)
    + """
SELECT account_id, rating_group, open_0_3, open_3_6, open_6_12, open_12_plus,
       CAST(open_0_3 AS DOUBLE) / nullif(t, 0) AS share_0_3, CAST(open_3_6 AS DOUBLE) / nullif(t, 0) AS share_3_6,
       CAST(open_6_12 AS DOUBLE) / nullif(t, 0) AS share_6_12, CAST(open_12_plus AS DOUBLE) / nullif(t, 0) AS share_12_plus
FROM (
  SELECT account_id, rating_group,
         count(*) FILTER (WHERE m <= 3) AS open_0_3, count(*) FILTER (WHERE m > 3 AND m <= 6) AS open_3_6,
         count(*) FILTER (WHERE m > 6 AND m <= 12) AS open_6_12, count(*) FILTER (WHERE m > 12) AS open_12_plus,
         count(*) AS t
  FROM (SELECT *, 12 * (2025 - year(report_date)) + (12 - month(report_date)) AS m FROM claim_fact
        WHERE status = 'Open' AND report_date IS NOT NULL
          AND rating_group IN (SELECT rating_group FROM assumptions_by_group))
  GROUP BY account_id, rating_group)
"""
)

CLAIM_KPIS = (
    with_steps(*_FACT_CTES)
    + f"""
SELECT account_id, rating_group, count(*) AS claim_count,
       sum(CAST(cumulative_paid AS DOUBLE)) / count(*) AS average_severity,
       count(*) FILTER (WHERE status = 'Closed') AS closed_claim_count,
       CAST(count(*) FILTER (WHERE status = 'Closed') AS DOUBLE) / count(*) AS closure_rate,
       avg(CASE WHEN status = 'Closed' THEN datediff('day', report_date, close_date) END) AS avg_time_to_settle_days,
       avg(CASE WHEN status = 'Open' THEN datediff('day', report_date, {VALUATION}) END) AS avg_open_claim_age_days
FROM claim_fact WHERE rating_group IN (SELECT rating_group FROM assumptions_by_group)
GROUP BY account_id, rating_group
"""
)

# Query name -> statement.
BY_QUERY = {
    "check_unique_claims": CHECK_UNIQUE_CLAIMS,
    "null_field_checks": NULL_FIELD_CHECKS,
    "allowed_value_checks": ALLOWED_VALUE_CHECKS,
    "range_checks": RANGE_CHECKS,
    "numeric_amount_check": NUMERIC_AMOUNT_CHECK,
    "orphan_transaction_check": ORPHAN_TRANSACTION_CHECK,
    "transaction_date_bounds_check": TRANSACTION_DATE_BOUNDS_CHECK,
    "duplicate_transaction_groups": DUPLICATE_TRANSACTION_GROUPS,
    "stage_tables": STAGE_TABLES,
    "parse_amounts": PARSE_AMOUNTS,
    "rank_duplicates": RANK_DUPLICATES,
    "clean_claims": CLEAN_CLAIMS,
    "flag_transactions": FLAG_TRANSACTIONS,
    "valid_transactions": VALID_TRANSACTIONS,
    "quarantine_transactions": QUARANTINE_TRANSACTIONS,
    "clean_premium_rates": CLEAN_PREMIUM_RATES,
    "assign_handlers": ASSIGN_HANDLERS,
    "claim_paid": CLAIM_PAID,
    "latest_case_reserve": LATEST_CASE_RESERVE,
    "claim_fact": CLAIM_FACT,
    "claim_durations": CLAIM_DURATIONS,
    "transaction_fact": TRANSACTION_FACT,
    "paid_triangle": PAID_TRIANGLE,
    "accident_year_dim": ACCIDENT_YEAR_DIM,
    "latest_diagonal": LATEST_DIAGONAL,
    "development_factors": DEVELOPMENT_FACTORS,
    "mature_years": MATURE_YEARS,
    "load_assumptions": LOAD_ASSUMPTIONS,
    "check_single_promotion": CHECK_SINGLE_PROMOTION,
    "promoted_run": PROMOTED_RUN,
    "triangle_matrix": TRIANGLE_MATRIX,
    "handler_workload": HANDLER_WORKLOAD,
    "rate_index": RATE_INDEX,
    "on_level_premium": ON_LEVEL_PREMIUM,
    "premium_and_expense": PREMIUM_AND_EXPENSE,
    "open_claim_aging": OPEN_CLAIM_AGING,
    "claim_kpis": CLAIM_KPIS,
}


def by_query() -> dict[str, str]:
    return dict(BY_QUERY)
