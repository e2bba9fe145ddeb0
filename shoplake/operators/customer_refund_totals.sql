-- uses: returns_enriched
-- Refunds per (customer, name); returns without a snapshot form the NULL group.
SELECT customer_id, name, CAST(round(sum(CAST(refund_amount AS DECIMAL(20,4))), 2) AS DOUBLE) AS total_refund_amount
FROM returns_enriched GROUP BY customer_id, name
