-- Cleaned customers: distinct raw rows with an id, lenient signup date, trimmed lower-case tier.
WITH d AS (
  SELECT DISTINCT customer_id, name, email, country, customer_tier, signup_date FROM shop_customers
)
SELECT customer_id, name, email, country,
  lower(trim(customer_tier, ' ')) AS customer_tier,
  CASE
    WHEN regexp_matches(trim(signup_date, ' '), '^\d{4}-\d{1,2}-\d{1,2}(\D|$)') THEN try_strptime(
      regexp_extract(trim(signup_date, ' '), '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) || '-' || lpad(regexp_extract(trim(signup_date, ' '), '^(\d{4})-(\d{1,2})-(\d{1,2})', 2), 2, '0')
      || '-' || lpad(regexp_extract(trim(signup_date, ' '), '^(\d{4})-(\d{1,2})-(\d{1,2})', 3), 2, '0'), '%Y-%m-%d')::DATE
    WHEN regexp_matches(trim(signup_date, ' '), '^\d{1,2}/\d{1,2}/\d{4}(\D|$)') THEN try_strptime(
      regexp_extract(trim(signup_date, ' '), '^(\d{1,2})/(\d{1,2})/(\d{4})', 3) || '-' || lpad(regexp_extract(trim(signup_date, ' '), '^(\d{1,2})/(\d{1,2})/(\d{4})', 2), 2, '0')
      || '-' || lpad(regexp_extract(trim(signup_date, ' '), '^(\d{1,2})/(\d{1,2})/(\d{4})', 1), 2, '0'), '%Y-%m-%d')::DATE
  END AS signup_date,
  TIMESTAMP '2025-01-01 00:00:00' AS ingested_at,
  'run_test' AS pipeline_run_id
FROM d
WHERE customer_id IS NOT NULL
