-- uses: stg_orders, stg_returns
-- Per customer id of staged orders: matched return rows and their refund total.
SELECT o.customer_id, count(r.return_id) AS total_returns,
  CAST(coalesce(round(sum(CAST(r.refund_amount AS DECIMAL(20,4))), 2), 0) AS DOUBLE) AS total_refunded
FROM stg_orders o LEFT JOIN stg_returns r ON o.order_id = r.order_id
GROUP BY o.customer_id
