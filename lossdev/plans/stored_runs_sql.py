"""Reference SQL (DuckDB dialect) of the jobs on the stored run history and on the reserves' reliability.

Each statement reads the input tables as views named after them; tests compare every job with its statement.
"""

from __future__ import annotations

from lossdev.plans.reference_sql import CLEAN_CLAIMS_CTE, FLAGGED_CTE, PARSED_CTE, PREMIUM_RATES_CTE, TRIANGLE_CTE, with_steps

HISTORY_CTE = """
known_decisions AS (SELECT * FROM promotion_log WHERE run_id IN (SELECT run_id FROM run_registry)),
promoted AS (SELECT arg_max(run_id, promotion_seq) AS id, max(promotion_seq) AS seq FROM known_decisions),
history AS (
  SELECT DISTINCT r.*, coalesce(r.run_id = p.id, false) AS is_promoted
  FROM stored_results r, promoted p WHERE r.run_id IN (SELECT run_id FROM run_registry)
)
"""

HISTORY_RESULTS = with_steps(HISTORY_CTE) + "SELECT * FROM history\n"

PROMOTED_RUN_REPORT = (
    with_steps(PREMIUM_RATES_CTE, HISTORY_CTE)
    + """,
per_method AS (
  SELECT account_id, accident_year, method, sum(ultimate) AS ultimate, sum(reserve) AS reserve
  FROM history WHERE is_promoted AND scenario = 'Base' AND method IN ('ChainLadder', 'ExpectedClaims', 'BornhuetterFerguson') GROUP BY ALL
),
premium AS (
  SELECT account_id, accident_year, sum(CAST(earned_premium_000 AS DOUBLE) * 1000) AS premium,
         sum(CAST(earned_premium_000 AS DOUBLE) * 1000 * expense_ratio) AS expense
  FROM premium_rates JOIN assumptions_by_group USING (rating_group) GROUP BY ALL
),
keys AS (SELECT DISTINCT account_id, accident_year FROM history WHERE is_promoted)
SELECT k.account_id, k.accident_year, b.ultimate AS ultimate_booked, b.reserve AS reserve_booked, b.ultimate - b.reserve AS paid_booked,
       (SELECT max(ultimate) - min(ultimate) FROM per_method m WHERE m.account_id = k.account_id AND m.accident_year = k.accident_year) AS method_spread,
       b.ultimate / nullif(premium, 0) AS loss_ratio, expense / nullif(premium, 0) AS expense_ratio,
       b.ultimate / nullif(premium, 0) + expense / nullif(premium, 0) AS combined_ratio
FROM keys k LEFT JOIN (SELECT * FROM per_method WHERE method = 'BornhuetterFerguson') b USING (account_id, accident_year)
LEFT JOIN premium USING (account_id, accident_year)
"""
)

COMPARE_RUNS = (
    with_steps(HISTORY_CTE)
    + """,
pair AS (
  SELECT id AS later, (SELECT arg_max(run_id, promotion_seq) FROM known_decisions WHERE promotion_seq < p.seq AND run_id <> p.id) AS earlier FROM promoted p
)
SELECT account_id, rating_group, method, scenario,
       sum(ultimate) FILTER (run_id = earlier) AS ultimate_before, sum(ultimate) FILTER (run_id = later) AS ultimate_after,
       sum(reserve) FILTER (run_id = earlier) AS reserve_before, sum(reserve) FILTER (run_id = later) AS reserve_after,
       sum(reserve) FILTER (run_id = later) - sum(reserve) FILTER (run_id = earlier) AS reserve_change
FROM history, pair WHERE earlier IS NOT NULL AND run_id IN (earlier, later) GROUP BY ALL
"""
)

BOOK_OVERVIEW = (
    with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE, PREMIUM_RATES_CTE, HISTORY_CTE)
    + """,
paid AS (SELECT claim_id, sum(amount) AS paid FROM valid WHERE transaction_type = 'Payment' GROUP BY claim_id),
facts AS (
  SELECT account_id, rating_group, accident_year, 1 AS claims, CAST(status = 'Open' AS INTEGER) AS open_claims, paid,
         NULL::DOUBLE AS earned_premium, NULL::DOUBLE AS ultimate, NULL::DOUBLE AS reserve
  FROM clean_claims LEFT JOIN paid USING (claim_id)
  UNION ALL SELECT account_id, rating_group, accident_year, 0, 0, NULL, CAST(earned_premium_000 AS DOUBLE) * 1000, NULL, NULL FROM premium_rates
  UNION ALL SELECT account_id, rating_group, accident_year, 0, 0, NULL, NULL, ultimate, reserve
  FROM history WHERE is_promoted AND scenario = 'Base' AND method = 'BornhuetterFerguson'
)
SELECT account_id, rating_group, accident_year, CAST(sum(claims) AS BIGINT) AS claims, CAST(coalesce(sum(open_claims), 0) AS BIGINT) AS open_claims,
       CAST(sum(paid) AS DOUBLE) AS paid, sum(earned_premium) AS earned_premium, sum(ultimate) AS ultimate_booked, sum(reserve) AS reserve_booked,
       sum(ultimate) / nullif(sum(earned_premium), 0) AS loss_ratio
FROM facts WHERE rating_group IN (SELECT rating_group FROM assumptions_by_group)
GROUP BY GROUPING SETS ((account_id, rating_group, accident_year), (account_id, rating_group), (account_id, accident_year), (account_id))
"""
)

PAYMENTS_ABOVE_RESERVE = (
    with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE)
    + """,
estimates AS (
  SELECT claim_id, transaction_date, amount AS prior_reserve FROM valid WHERE transaction_type = 'CaseReserveEstimate'
  QUALIFY row_number() OVER (PARTITION BY claim_id, transaction_date ORDER BY transaction_id DESC, amount DESC) = 1
)
SELECT transaction_id, p.claim_id, account_id, p.transaction_date, amount, prior_reserve,
       CAST(amount AS DOUBLE) / nullif(CAST(prior_reserve AS DOUBLE), 0) AS ratio
FROM (SELECT * FROM valid WHERE transaction_type = 'Payment') p
ASOF JOIN estimates e ON p.claim_id = e.claim_id AND p.transaction_date > e.transaction_date
WHERE amount > prior_reserve
"""
)

RESERVE_STANDARD_ERROR = (
    with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE, TRIANGLE_CTE)
    + """,
links AS (
  SELECT a.account_id, a.rating_group, a.dev_age_months AS age, CAST(a.cumulative_paid AS DOUBLE) AS c, CAST(b.cumulative_paid AS DOUBLE) AS d
  FROM assumed_triangle a JOIN assumed_triangle b USING (account_id, rating_group, accident_year) WHERE b.dev_age_months = a.dev_age_months + 12
),
factors AS (SELECT account_id, rating_group, age, sum(d) / sum(c) AS f, sum(c) AS s, count(*) AS n FROM links GROUP BY ALL),
spreads AS (
  SELECT account_id, rating_group, age, any_value(f) AS f, any_value(s) AS s, any_value(n) AS n,
         CASE WHEN any_value(n) > 1 THEN sum(c * (d / c - f) ** 2) / (any_value(n) - 1) END AS v
  FROM links JOIN factors USING (account_id, rating_group, age) GROUP BY ALL
),
wide AS (
  SELECT account_id, rating_group, max(v) FILTER (age = 36) AS v36, max(v) FILTER (age = 48) AS v48 FROM spreads GROUP BY ALL
),
steps AS (
  SELECT account_id, rating_group, age, f, s,
         CASE WHEN age < 60 OR n > 1 THEN v WHEN v36 = 0 THEN 0
              WHEN v36 IS NOT NULL AND v48 IS NOT NULL THEN least(v48 ** 2 / v36, v36, v48) END AS v
  FROM spreads JOIN wide USING (account_id, rating_group)
),
cohorts AS (
  SELECT account_id, rating_group, accident_year, max(dev_age_months) AS latest, CAST(arg_max(cumulative_paid, dev_age_months) AS DOUBLE) AS paid
  FROM assumed_triangle GROUP BY ALL
),
ages AS (
  SELECT c.*, g.age, f, v, s,
         paid * coalesce(product(f) OVER (PARTITION BY c.account_id, c.rating_group, accident_year ORDER BY g.age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS p
  FROM cohorts c JOIN (SELECT unnest([12, 24, 36, 48, 60]) AS age) g ON g.age >= latest
  LEFT JOIN steps s ON s.account_id = c.account_id AND s.rating_group = c.rating_group AND s.age = g.age
),
ends AS (
  SELECT account_id, rating_group, accident_year, CASE WHEN count(f) = count(*) THEN any_value(paid) * product(f) END AS ultimate,
         CASE WHEN count(v) = count(*) THEN sum(v / f ** 2 * (1 / p + 1 / s)) END AS spread
  FROM ages GROUP BY ALL
)
SELECT account_id, rating_group, accident_year, paid AS paid_to_date, CASE WHEN latest = 72 THEN paid ELSE ultimate END AS ultimate,
       CASE WHEN latest = 72 THEN 0 ELSE ultimate - paid END AS reserve, CASE WHEN latest = 72 THEN 0 ELSE ultimate * sqrt(spread) END AS standard_error
FROM cohorts LEFT JOIN ends USING (account_id, rating_group, accident_year)
"""
)

# Each open claim's latest estimate at each year end.
STANDING_CTE = """
standing AS (
  SELECT c.claim_id, c.account_id, c.rating_group, c.accident_year, e AS eval_year, arg_max(v.amount, (v.transaction_date, v.transaction_id, v.amount)) AS estimate
  FROM valid v JOIN clean_claims c USING (claim_id), (SELECT unnest(range(2020, 2026)) AS e)
  WHERE v.transaction_type = 'CaseReserveEstimate' AND year(v.transaction_date) <= e AND (c.close_date IS NULL OR year(c.close_date) > e)
  GROUP BY ALL
)
"""

INCURRED_TRIANGLE = (
    with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE, TRIANGLE_CTE, STANDING_CTE)
    + """,
begun AS (
  SELECT account_id, rating_group, accident_year, min(year(transaction_date)) AS y
  FROM valid WHERE transaction_type IN ('Payment', 'CaseReserveEstimate') GROUP BY ALL
),
cohort_ages AS (
  SELECT account_id, rating_group, accident_year, e AS eval_year, CAST((e - accident_year + 1) * 12 AS INTEGER) AS dev_age_months
  FROM begun, (SELECT unnest(range(2020, 2026)) AS e) WHERE e >= y AND e BETWEEN accident_year AND accident_year + 5
),
cases AS (SELECT account_id, rating_group, accident_year, eval_year, sum(estimate) AS outstanding FROM standing GROUP BY ALL)
SELECT account_id, rating_group, accident_year, dev_age_months, coalesce(cumulative_paid, 0) AS cumulative_paid,
       coalesce(outstanding, 0) AS case_outstanding, coalesce(cumulative_paid, 0) + coalesce(outstanding, 0) AS incurred
FROM cohort_ages LEFT JOIN cases USING (account_id, rating_group, accident_year, eval_year)
LEFT JOIN paid_triangle USING (account_id, rating_group, accident_year, dev_age_months)
"""
)

CASE_RESERVE_RUNOFF = (
    with_steps(CLEAN_CLAIMS_CTE, PARSED_CTE, FLAGGED_CTE, STANDING_CTE)
    + """,
per_claim AS (
  SELECT s.eval_year AS snapshot_year, s.account_id, s.rating_group, s.estimate AS reserve_then, coalesce(n.estimate, 0) AS reserve_now,
         coalesce((SELECT sum(amount) FROM valid v WHERE v.claim_id = s.claim_id AND transaction_type = 'Payment' AND year(transaction_date) > s.eval_year), 0) AS paid_since
  FROM standing s LEFT JOIN standing n ON n.claim_id = s.claim_id AND n.eval_year = 2025 WHERE s.eval_year < 2025
)
SELECT CAST(snapshot_year AS INTEGER) AS snapshot_year, account_id, rating_group, count(*) AS claims, sum(reserve_then) AS reserve_then,
       sum(paid_since) AS paid_since, sum(reserve_now) AS reserve_now, sum(paid_since) + sum(reserve_now) - sum(reserve_then) AS shortfall
FROM per_claim GROUP BY ALL
"""
)
