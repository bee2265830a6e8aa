-- Mean household balance over the 1, 3 and 6 months before each party's anchor (views clean, clean_openings).
WITH anchors AS (SELECT DISTINCT ip_id, open_date AS anchor_date FROM clean_openings),
party_hh AS (SELECT DISTINCT ip_id, hh_id_in_wh FROM clean),
keys AS (SELECT a.ip_id, p.hh_id_in_wh, a.anchor_date FROM anchors a JOIN party_hh p USING (ip_id))
SELECT k.ip_id, k.hh_id_in_wh, k.anchor_date,
  (SELECT AVG(curr_bal_amt) FROM clean c WHERE c.hh_id_in_wh = k.hh_id_in_wh AND c.business_date <= k.anchor_date
     AND c.business_date > CAST(k.anchor_date - INTERVAL 1 MONTH AS DATE)) AS avg_bal_1m,
  (SELECT AVG(curr_bal_amt) FROM clean c WHERE c.hh_id_in_wh = k.hh_id_in_wh AND c.business_date <= k.anchor_date
     AND c.business_date > CAST(k.anchor_date - INTERVAL 3 MONTH AS DATE)) AS avg_bal_3m,
  (SELECT AVG(curr_bal_amt) FROM clean c WHERE c.hh_id_in_wh = k.hh_id_in_wh AND c.business_date <= k.anchor_date
     AND c.business_date > CAST(k.anchor_date - INTERVAL 6 MONTH AS DATE)) AS avg_bal_6m
FROM keys k
