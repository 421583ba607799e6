-- The customer balance row after every payment ledger event without an error.
WITH RECURSIVE
events AS (
    SELECT DISTINCT seq, key, id, ts, customer_id, product_id, product_count, price, status, source
    FROM order_log
    WHERE customer_id IS NOT NULL AND TRUE
),
numbered AS (
    SELECT e.*,
           row_number() OVER (PARTITION BY e.customer_id ORDER BY e.seq) AS n,
           CASE WHEN e.status = 'NEW' THEN 1
                WHEN e.status = 'CONFIRMED' THEN 2
                WHEN e.status = 'ROLLBACK' AND e.source IS NOT NULL AND e.source <> 'PAYMENT' THEN 3
                ELSE 0 END AS act,
           COALESCE(e.price, 0) AS q
    FROM events e
),
fold(entity, n, a, r, reply) AS (
    SELECT id, 0::BIGINT, amount_available, amount_reserved, NULL::VARCHAR FROM customer_accounts
    UNION ALL
    SELECT f.entity, f.n + 1,
           CASE WHEN e.act = 1 AND e.q <= f.a THEN f.a - e.q
                WHEN e.act = 3 THEN f.a + e.q
                ELSE f.a END,
           CASE WHEN e.act = 1 AND e.q <= f.a THEN f.r + e.q
                WHEN e.act IN (2, 3) THEN f.r - e.q
                ELSE f.r END,
           CASE WHEN e.act = 1 AND e.q <= f.a THEN 'ACCEPT'
                WHEN e.act = 1 THEN 'REJECT' END
    FROM fold f JOIN numbered e ON e.customer_id = f.entity AND e.n = f.n + 1
),
ledger AS (
    SELECT e.*, f.reply, f.a, f.r,
           CASE WHEN f.entity IS NULL THEN 'unknown_entity'
                WHEN e.status IS NULL THEN 'null_status'
                WHEN e.status = 'ROLLBACK' AND e.source IS NULL THEN 'null_source' END AS error
    FROM numbered e LEFT JOIN fold f ON f.entity = e.customer_id AND f.n = e.n
)
SELECT seq, customer_id, a AS amount_available, r AS amount_reserved
FROM ledger
WHERE error IS NULL
