-- uses: enriched_orders
-- Net spend per (customer, country, name), an order counted on every line.
SELECT customer_id, country, name,
  CAST(round(sum(CAST(net_amount AS DECIMAL(20,4))), 2) AS DOUBLE) AS lifetime_net_spend
FROM enriched_orders GROUP BY customer_id, country, name
