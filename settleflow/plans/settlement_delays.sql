WITH sent AS (
    SELECT key, min(ts) AS sent FROM order_log WHERE key IS NOT NULL AND status = 'NEW' GROUP BY key
), reached AS (
    SELECT key, CASE topic WHEN 'payment-orders' THEN 'payment_reply' ELSE 'stock_reply' END AS stage, min(ts) AS ts
    FROM reply_log WHERE topic IN ('payment-orders', 'stock-orders') GROUP BY ALL
    UNION ALL
    SELECT key, 'verdict', min(ts) FROM order_log WHERE status IN ('CONFIRMED', 'REJECTED', 'ROLLBACK') GROUP BY key
), delays AS (
    SELECT date_trunc('hour', sent) AS hour, stage, epoch_us(reached.ts) - epoch_us(sent) AS delay
    FROM sent CROSS JOIN (VALUES ('payment_reply'), ('stock_reply'), ('verdict')) AS stages (stage)
    LEFT JOIN reached USING (key, stage)
), ranked AS (
    SELECT *, count(delay) OVER (PARTITION BY hour, stage) AS n,
           count(delay) OVER (PARTITION BY hour, stage ORDER BY delay) AS up_to
    FROM delays
)
SELECT hour, stage, count(*) AS orders, count(delay) AS reached,
       min(delay) FILTER (up_to * 100 >= n * 50) AS median_us,
       min(delay) FILTER (up_to * 100 >= n * 95) AS p95_us,
       max(delay) AS longest_us
FROM ranked GROUP BY hour, stage
