-- Raw orders left-joined to raw lines and raw customers.
SELECT o.customer_id, o.order_id, o.order_date, o.status, o.total_amount, o.discount_pct,
  i.item_id, i.product_name, i.category, i.quantity, i.unit_price,
  c.name, c.email, c.country, c.customer_tier, c.signup_date
FROM shop_orders o
LEFT JOIN shop_order_items i ON o.order_id = i.order_id
LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
