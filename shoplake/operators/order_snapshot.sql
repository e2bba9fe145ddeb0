-- uses: enriched_orders
-- One row per order: the first enriched row by item id, category, customer, name, tier, net (NULLs last).
SELECT order_id, customer_id, name, category, customer_tier, net_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY item_id ASC NULLS LAST, category ASC NULLS LAST,
    customer_id ASC NULLS LAST, name ASC NULLS LAST, customer_tier ASC NULLS LAST, net_amount ASC NULLS LAST) AS rn
  FROM enriched_orders
) WHERE rn = 1
