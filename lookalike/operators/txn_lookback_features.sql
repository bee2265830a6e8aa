-- Transfer and mortgage activity per party and anchor (views clean_transactions, clean_openings).
WITH t AS (
  SELECT ip_id, txn_date, transfer_outgoing_cnt + mortgage_outgoing_cnt AS cnt,
         transfer_outgoing_amt + mortgage_outgoing_amt AS amt
  FROM clean_transactions
),
a AS (SELECT DISTINCT ip_id, open_date AS anchor_date FROM clean_openings WHERE ip_id IN (SELECT ip_id FROM t)),
m AS (
SELECT a.ip_id, a.anchor_date, right(CAST(a.ip_id AS VARCHAR), 8) AS ip_id_short,
  (SELECT SUM(cnt) FROM t WHERE t.ip_id = a.ip_id AND t.txn_date <= a.anchor_date) AS cnt_total,
  (SELECT SUM(amt) FROM t WHERE t.ip_id = a.ip_id AND t.txn_date <= a.anchor_date) AS amt_total,
  (SELECT AVG(cnt) FROM t WHERE t.ip_id = a.ip_id AND t.txn_date <= a.anchor_date AND t.txn_date > CAST(a.anchor_date - INTERVAL 2 MONTH AS DATE)) AS cnt_mean_2m,
  (SELECT AVG(amt) FROM t WHERE t.ip_id = a.ip_id AND t.txn_date <= a.anchor_date AND t.txn_date > CAST(a.anchor_date - INTERVAL 2 MONTH AS DATE)) AS amt_mean_2m,
  (SELECT AVG(cnt) FROM t WHERE t.ip_id = a.ip_id AND t.txn_date <= a.anchor_date AND t.txn_date > CAST(a.anchor_date - INTERVAL 3 MONTH AS DATE)) AS cnt_mean_3m,
  (SELECT AVG(amt) FROM t WHERE t.ip_id = a.ip_id AND t.txn_date <= a.anchor_date AND t.txn_date > CAST(a.anchor_date - INTERVAL 3 MONTH AS DATE)) AS amt_mean_3m,
  (SELECT AVG(cnt) FROM t WHERE t.ip_id = a.ip_id AND t.txn_date <= a.anchor_date AND t.txn_date > CAST(a.anchor_date - INTERVAL 6 MONTH AS DATE)) AS cnt_mean_6m,
  (SELECT AVG(amt) FROM t WHERE t.ip_id = a.ip_id AND t.txn_date <= a.anchor_date AND t.txn_date > CAST(a.anchor_date - INTERVAL 6 MONTH AS DATE)) AS amt_mean_6m,
  (SELECT AVG(cnt) FROM t WHERE t.ip_id = a.ip_id AND t.txn_date <= a.anchor_date AND t.txn_date > CAST(a.anchor_date - INTERVAL 12 MONTH AS DATE)) AS cnt_mean_12m,
  (SELECT AVG(amt) FROM t WHERE t.ip_id = a.ip_id AND t.txn_date <= a.anchor_date AND t.txn_date > CAST(a.anchor_date - INTERVAL 12 MONTH AS DATE)) AS amt_mean_12m
FROM a
)
SELECT *,
  cnt_total - cnt_mean_2m AS cnt_diff_2m, (cnt_total - cnt_mean_2m) / CASE WHEN cnt_mean_2m = 0 THEN 1 ELSE cnt_mean_2m END AS cnt_ratio_2m,
  amt_total - amt_mean_2m AS amt_diff_2m, (amt_total - amt_mean_2m) / CASE WHEN amt_mean_2m = 0 THEN 1 ELSE amt_mean_2m END AS amt_ratio_2m,
  cnt_total - cnt_mean_3m AS cnt_diff_3m, (cnt_total - cnt_mean_3m) / CASE WHEN cnt_mean_3m = 0 THEN 1 ELSE cnt_mean_3m END AS cnt_ratio_3m,
  amt_total - amt_mean_3m AS amt_diff_3m, (amt_total - amt_mean_3m) / CASE WHEN amt_mean_3m = 0 THEN 1 ELSE amt_mean_3m END AS amt_ratio_3m,
  cnt_total - cnt_mean_6m AS cnt_diff_6m, (cnt_total - cnt_mean_6m) / CASE WHEN cnt_mean_6m = 0 THEN 1 ELSE cnt_mean_6m END AS cnt_ratio_6m,
  amt_total - amt_mean_6m AS amt_diff_6m, (amt_total - amt_mean_6m) / CASE WHEN amt_mean_6m = 0 THEN 1 ELSE amt_mean_6m END AS amt_ratio_6m,
  cnt_total - cnt_mean_12m AS cnt_diff_12m, (cnt_total - cnt_mean_12m) / CASE WHEN cnt_mean_12m = 0 THEN 1 ELSE cnt_mean_12m END AS cnt_ratio_12m,
  amt_total - amt_mean_12m AS amt_diff_12m, (amt_total - amt_mean_12m) / CASE WHEN amt_mean_12m = 0 THEN 1 ELSE amt_mean_12m END AS amt_ratio_12m
FROM m
