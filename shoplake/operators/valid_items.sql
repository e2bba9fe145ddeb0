-- uses: clean_order_items, clean_orders
-- Order lines whose order exists, each once.
SELECT * FROM clean_order_items i
WHERE EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = i.order_id)
