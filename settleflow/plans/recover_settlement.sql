WITH pairs AS (
    SELECT p.key, p.customer_id, p.product_id, coalesce(p.product_count, 0) AS product_count, coalesce(p.price, 0) AS price,
           CASE WHEN p.status = 'ACCEPT' AND s.status = 'ACCEPT' THEN 'CONFIRMED'
                WHEN p.status = 'REJECT' AND s.status = 'REJECT' THEN 'REJECTED'
                WHEN p.status = 'REJECT' OR s.status = 'REJECT' THEN 'ROLLBACK' END AS status,
           CASE WHEN p.status = 'REJECT' AND s.status = 'REJECT' THEN NULL
                WHEN p.status = 'REJECT' THEN 'PAYMENT' WHEN s.status = 'REJECT' THEN 'STOCK' END AS source,
           greatest(p.ts, s.ts) AS ts, p.seq AS p_seq, s.seq AS s_seq
    FROM reply_log p JOIN reply_log s ON p.key = s.key AND abs(epoch_us(p.ts) - epoch_us(s.ts)) <= 10000000
    WHERE p.topic = 'payment-orders' AND s.topic = 'stock-orders' AND p.status IS NOT NULL AND s.status IS NOT NULL
), missing AS (
    SELECT * FROM pairs
    WHERE key NOT IN (SELECT key FROM order_log WHERE key IS NOT NULL AND status IN ('CONFIRMED', 'REJECTED', 'ROLLBACK'))
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, p_seq DESC, s_seq DESC) = 1
), verdicts AS (
    SELECT customer_id, product_id, product_count, price, status, source FROM (SELECT DISTINCT * FROM order_log)
    UNION ALL SELECT customer_id, product_id, product_count, price, status, source FROM missing
), moves AS (
    SELECT 'PAYMENT' AS ledger, customer_id AS id, -coalesce(price, 0) AS a, coalesce(price, 0) AS r
    FROM (SELECT DISTINCT key, customer_id, price, CASE WHEN key IS NULL THEN seq END
          FROM reply_log WHERE topic = 'payment-orders' AND status = 'ACCEPT')
    UNION ALL
    SELECT 'STOCK', product_id, -coalesce(product_count, 0), coalesce(product_count, 0)
    FROM (SELECT DISTINCT key, product_id, product_count, CASE WHEN key IS NULL THEN seq END
          FROM reply_log WHERE topic = 'stock-orders' AND status = 'ACCEPT')
    UNION ALL SELECT 'PAYMENT', customer_id, 0, -coalesce(price, 0) FROM verdicts WHERE status = 'CONFIRMED'
    UNION ALL SELECT 'STOCK', product_id, 0, -coalesce(product_count, 0) FROM verdicts WHERE status = 'CONFIRMED'
    UNION ALL SELECT 'PAYMENT', customer_id, coalesce(price, 0), -coalesce(price, 0)
    FROM verdicts WHERE status = 'ROLLBACK' AND source <> 'PAYMENT'
    UNION ALL SELECT 'STOCK', product_id, coalesce(product_count, 0), -coalesce(product_count, 0)
    FROM verdicts WHERE status = 'ROLLBACK' AND source <> 'STOCK'
), sums AS (SELECT ledger, id, sum(a) AS a, sum(r) AS r FROM moves GROUP BY ledger, id),
tables AS (
    SELECT 'PAYMENT' AS ledger, id, amount_available AS a, amount_reserved AS r FROM customer_accounts
    UNION ALL SELECT 'STOCK', id, available_items, reserved_items FROM product_stock
)
SELECT ledger, id AS entity_id, CAST(tables.a + coalesce(sums.a, 0) AS BIGINT) AS available,
       CAST(tables.r + coalesce(sums.r, 0) AS BIGINT) AS reserved
FROM tables LEFT JOIN sums USING (ledger, id)
