-- uses: returns_enriched
-- Returns whose refund exceeds their order's net, with the excess.
SELECT return_id, order_id, customer_id, refund_amount, net_amount,
  CAST(round(CAST(refund_amount AS DECIMAL(20,4)) - CAST(net_amount AS DECIMAL(20,4)), 2) AS DOUBLE) AS excess_amount
FROM returns_enriched WHERE refund_exceeds_order
