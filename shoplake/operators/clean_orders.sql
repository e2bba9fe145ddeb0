-- Cleaned orders: distinct raw rows with both ids, lenient date, negative flag, exact net amount.
WITH d AS (
  SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, discount_pct FROM shop_orders
), t AS (
  SELECT *, trim(order_date, ' ') AS dt FROM d WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
)
SELECT order_id, customer_id,
  CASE
    WHEN regexp_matches(dt, '^\d{4}-\d{1,2}-\d{1,2}(\D|$)') THEN try_strptime(
      regexp_extract(dt, '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) || '-' || lpad(regexp_extract(dt, '^(\d{4})-(\d{1,2})-(\d{1,2})', 2), 2, '0')
      || '-' || lpad(regexp_extract(dt, '^(\d{4})-(\d{1,2})-(\d{1,2})', 3), 2, '0'), '%Y-%m-%d')::DATE
    WHEN regexp_matches(dt, '^\d{1,2}/\d{1,2}/\d{4}(\D|$)') THEN try_strptime(
      regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4})', 3) || '-' || lpad(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4})', 2), 2, '0')
      || '-' || lpad(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4})', 1), 2, '0'), '%Y-%m-%d')::DATE
  END AS order_date,
  status, total_amount, discount_pct,
  coalesce(total_amount < 0, false) AS is_negative_amount,
  CAST(round(CAST(total_amount AS DECIMAL(20,4)) * (100 - CAST(discount_pct AS DECIMAL(20,4))) * 0.01, 2) AS DOUBLE) AS net_amount,
  TIMESTAMP '2025-01-01 00:00:00' AS ingested_at,
  'run_test' AS pipeline_run_id
FROM t
