-- uses: clean_order_items, clean_orders
-- Order lines whose order id is NULL or matches no cleaned order.
SELECT order_id, item_id, product_name, category, quantity, unit_price, ingested_at, pipeline_run_id
FROM clean_order_items i
WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = i.order_id)
