-- Keys whose latest record is a plain NEW submission.
SELECT key, seq, ts, customer_id, product_id, product_count, price
FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
    FROM order_log
    WHERE key IS NOT NULL
)
WHERE rn = 1 AND NOT (price IS NULL AND product_count IS NULL) AND status = 'NEW'
