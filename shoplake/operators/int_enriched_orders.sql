-- uses: stg_orders, stg_customers, stg_order_items
-- Staged orders with their customers (inner) and lines (left): the base of the marts.
SELECT o.order_id, o.order_date, o.order_month, o.order_year, o.order_day_of_week, o.status, o.total_amount,
  o.discount_pct, o.net_amount, o.is_negative_amount, o.customer_id, c.customer_name, c.email, c.country,
  c.customer_tier, c.signup_date, c.days_since_signup, i.item_id, i.product_name, i.category, i.quantity,
  i.unit_price, i.line_total
FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
LEFT JOIN stg_order_items i ON o.order_id = i.order_id
