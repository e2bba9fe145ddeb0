-- uses: customer_lifetime_spend_per_order
-- Rank within country by per-order spend, highest first, NULL spend last, ties sharing a rank.
SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY lifetime_net_spend DESC NULLS LAST) AS INTEGER) AS spend_rank_in_country
FROM customer_lifetime_spend_per_order
