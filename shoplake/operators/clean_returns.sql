-- Cleaned returns: distinct raw rows with a lenient return date; no key filter.
WITH d AS (
  SELECT DISTINCT return_id, order_id, return_date, reason, refund_amount FROM shop_returns
)
SELECT return_id, order_id,
  CASE
    WHEN regexp_matches(trim(return_date, ' '), '^\d{4}-\d{1,2}-\d{1,2}(\D|$)') THEN try_strptime(
      regexp_extract(trim(return_date, ' '), '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) || '-' || lpad(regexp_extract(trim(return_date, ' '), '^(\d{4})-(\d{1,2})-(\d{1,2})', 2), 2, '0')
      || '-' || lpad(regexp_extract(trim(return_date, ' '), '^(\d{4})-(\d{1,2})-(\d{1,2})', 3), 2, '0'), '%Y-%m-%d')::DATE
    WHEN regexp_matches(trim(return_date, ' '), '^\d{1,2}/\d{1,2}/\d{4}(\D|$)') THEN try_strptime(
      regexp_extract(trim(return_date, ' '), '^(\d{1,2})/(\d{1,2})/(\d{4})', 3) || '-' || lpad(regexp_extract(trim(return_date, ' '), '^(\d{1,2})/(\d{1,2})/(\d{4})', 2), 2, '0')
      || '-' || lpad(regexp_extract(trim(return_date, ' '), '^(\d{1,2})/(\d{1,2})/(\d{4})', 1), 2, '0'), '%Y-%m-%d')::DATE
  END AS return_date,
  reason, refund_amount,
  TIMESTAMP '2025-01-01 00:00:00' AS ingested_at,
  'run_test' AS pipeline_run_id
FROM d
