-- uses: clean_orders, clean_customers
-- Each cleaned order paired with every cleaned customer row of its id.
SELECT o.*, c.name, c.email, c.country, c.customer_tier, c.signup_date
FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
