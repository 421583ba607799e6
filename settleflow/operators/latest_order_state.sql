-- Last record per order key in log order; keys whose last record is a deletion are left out.
SELECT key, seq, ts, id, customer_id, product_id, product_count, price, status, source
FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
    FROM order_log
    WHERE key IS NOT NULL
)
WHERE rn = 1 AND NOT (price IS NULL AND product_count IS NULL)
