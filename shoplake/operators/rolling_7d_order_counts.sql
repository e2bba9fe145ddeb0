-- uses: customer_order_days
-- Per customer order day, the customer's distinct order days in it and the six before.
SELECT d.customer_id, d.order_date, CAST(d.order_date - DATE '1970-01-01' AS BIGINT) AS date_as_long,
  CAST(CASE WHEN d.order_date IS NULL THEN 0 ELSE (
    SELECT count(*) FROM customer_order_days e
    WHERE e.customer_id IS NOT DISTINCT FROM d.customer_id AND e.order_date BETWEEN d.order_date - 6 AND d.order_date
  ) END AS BIGINT) AS rolling_7d_order_count
FROM customer_order_days d
