-- uses: enriched_orders
-- Net spend per (customer, country, name), each distinct (order, net) pair counted once.
WITH g AS (SELECT DISTINCT customer_id, country, name FROM enriched_orders),
p AS (SELECT DISTINCT customer_id, country, name, order_id, net_amount FROM enriched_orders WHERE net_amount IS NOT NULL),
s AS (SELECT customer_id, country, name, sum(CAST(net_amount AS DECIMAL(20,4))) AS total FROM p GROUP BY ALL)
SELECT g.customer_id, g.country, g.name, CAST(round(s.total, 2) AS DOUBLE) AS lifetime_net_spend
FROM g LEFT JOIN s ON g.customer_id IS NOT DISTINCT FROM s.customer_id
  AND g.country IS NOT DISTINCT FROM s.country AND g.name IS NOT DISTINCT FROM s.name
