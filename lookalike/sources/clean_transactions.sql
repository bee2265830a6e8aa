-- Clean daily transactions: readable day, reloads (equal but for load_ts) collapsed to the earliest load.
SELECT ip_id, txn_date, transfer_outgoing_cnt, mortgage_outgoing_cnt, transfer_outgoing_amt,
       mortgage_outgoing_amt, MIN(load_ts) AS load_ts
FROM (
  SELECT *, CAST(try_strptime(regexp_replace(ods_business_dt, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) AS txn_date
  FROM txn_daily
  WHERE regexp_matches(regexp_replace(ods_business_dt, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
)
WHERE txn_date IS NOT NULL
GROUP BY ALL
