-- uses: category_revenue_share, enriched_orders
-- Serving rows per category and month start: revenue and distinct orders.
SELECT s.category, make_date(s.year, s.month, 1) AS revenue_date, s.category_monthly_revenue AS total_revenue,
  (SELECT count(DISTINCT e.order_id) FROM enriched_orders e
   WHERE e.category = s.category AND year(e.order_date) = s.year AND month(e.order_date) = s.month) AS order_count
FROM category_revenue_share s
WHERE s.year IS NOT NULL AND s.month IS NOT NULL AND s.category IS NOT NULL
