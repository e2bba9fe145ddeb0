-- Cleaned order lines: distinct raw rows, nothing else filtered.
SELECT DISTINCT item_id, order_id, product_name, category, quantity, unit_price,
  TIMESTAMP '2025-01-01 00:00:00' AS ingested_at,
  'run_test' AS pipeline_run_id
FROM shop_order_items
