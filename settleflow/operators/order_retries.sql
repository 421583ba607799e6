-- NEW submissions whose key and body repeat an earlier NEW row of the same key.
WITH submitted AS (
    SELECT DISTINCT * FROM order_log WHERE status = 'NEW' AND key IS NOT NULL
),
ranked AS (
    SELECT *,
           first_value(seq) OVER w AS original_seq,
           first_value(ts) OVER w AS original_ts
    FROM submitted
    WINDOW w AS (PARTITION BY key, customer_id, product_id, product_count, price ORDER BY seq)
)
SELECT key, seq, original_seq, ts, original_ts, customer_id, product_id, product_count, price
FROM ranked
WHERE seq > original_seq
