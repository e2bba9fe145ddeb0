-- uses: int_enriched_orders
-- Per customer: distinct orders, line-fanned net spend, first and last order day, distinct categories.
SELECT customer_id, count(DISTINCT order_id) AS total_orders,
  CAST(round(sum(CAST(net_amount AS DECIMAL(20,4))), 2) AS DOUBLE) AS lifetime_net_spend,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  count(DISTINCT category) AS categories_purchased
FROM int_enriched_orders GROUP BY customer_id
