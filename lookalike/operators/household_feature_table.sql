-- Household features at 2023-12-31 over clean snapshots (the CTE "clean").
WITH pm AS (SELECT DISTINCT prd_name, standardized_prd_name FROM product_map),
r AS (
  SELECT c.*, COALESCE(pm.standardized_prd_name, 'Other') AS product_std
  FROM clean c LEFT JOIN pm ON c.prd_name = pm.prd_name
  WHERE c.business_date <= DATE '2023-12-31'
),
w AS (
  SELECT *,
    LAG(curr_bal_amt) OVER o AS p_bal,
    LAG(business_date) OVER o AS p_date,
    AVG(curr_bal_amt) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mov_avg,
    STDDEV_SAMP(curr_bal_amt) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mov_std
  FROM r WINDOW o AS (PARTITION BY hh_id_in_wh ORDER BY business_date, ar_id)
),
agg AS (
  SELECT hh_id_in_wh,
    DATE '2023-12-31' - MIN(open_date) AS hh_longevity,
    arg_max_null(curr_bal_amt, (business_date, ar_id)) AS latest_balance,
    arg_max_null(ledger_bal_amt, (business_date, ar_id)) AS latest_ledger_balance,
    AVG(curr_bal_amt) AS balance_mean, MAX(curr_bal_amt) AS balance_max, MIN(curr_bal_amt) AS balance_min,
    STDDEV_SAMP(curr_bal_amt) AS balance_std,
    AVG(ledger_bal_amt) AS ledger_balance_mean, MAX(ledger_bal_amt) AS ledger_balance_max,
    MIN(ledger_bal_amt) AS ledger_balance_min, STDDEV_SAMP(ledger_bal_amt) AS ledger_balance_std,
    COUNT(DISTINCT product_std) AS product_diversity,
    COUNT(*) AS transaction_count,
    DATE '2023-12-31' - MAX(business_date) AS transaction_recency,
    COUNT(DISTINCT st_code) AS state_count, COUNT(DISTINCT cntry_code) AS country_count,
    COUNT(DISTINCT ar_type_code) AS account_type_count,
    MIN(business_date) AS d0, MAX(business_date) AS d1,
    AVG(CASE WHEN business_date <> p_date THEN (curr_bal_amt - p_bal) / (business_date - p_date) END) AS balance_trend,
    COUNT(*) FILTER (WHERE business_date >= DATE '2023-12-31' - 30) AS recent_activity_1m,
    COUNT(DISTINCT product_std) FILTER (WHERE business_date >= DATE '2023-12-31' - 90) AS recent_product_diversity_3m,
    MAX(mov_avg) AS max_moving_avg, SUM(curr_bal_amt) AS balance_sum, VAR_SAMP(curr_bal_amt) AS balance_variance,
    MAX(mov_std) AS max_rolling_std
  FROM w GROUP BY hh_id_in_wh
)
SELECT * EXCLUDE (d0, d1),
  CASE WHEN d0 = d1 THEN 0 ELSE transaction_count / (
    (year(d1) - year(d0)) * 12 + month(d1) - month(d0)
    + CASE WHEN day(d1) = day(d0) OR (d1 = last_day(d1) AND d0 = last_day(d0)) THEN 0
           ELSE (day(d1) - day(d0)) / 31.0 END) END AS transaction_frequency
FROM agg
