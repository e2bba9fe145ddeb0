-- uses: enriched_orders
-- Distinct (customer, order day) pairs.
SELECT DISTINCT customer_id, order_date FROM enriched_orders
