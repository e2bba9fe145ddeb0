-- uses: wide_orders
-- The first five wide rows by order id, item id, then every other column; NULLs last.
SELECT * FROM wide_orders
ORDER BY order_id NULLS LAST, item_id NULLS LAST, customer_id NULLS LAST, order_date NULLS LAST,
  status NULLS LAST, total_amount NULLS LAST, discount_pct NULLS LAST, product_name NULLS LAST,
  category NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST, name NULLS LAST, email NULLS LAST,
  country NULLS LAST, customer_tier NULLS LAST, signup_date NULLS LAST
LIMIT 5
