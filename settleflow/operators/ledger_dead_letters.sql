-- Events either ledger skipped, with the reason.
WITH RECURSIVE
p_events AS (
    SELECT DISTINCT seq, key, id, ts, customer_id, product_id, product_count, price, status, source
    FROM order_log
    WHERE customer_id IS NOT NULL AND TRUE
),
p_numbered AS (
    SELECT e.*,
           row_number() OVER (PARTITION BY e.customer_id ORDER BY e.seq) AS n,
           CASE WHEN e.status = 'NEW' THEN 1
                WHEN e.status = 'CONFIRMED' THEN 2
                WHEN e.status = 'ROLLBACK' AND e.source IS NOT NULL AND e.source <> 'PAYMENT' THEN 3
                ELSE 0 END AS act,
           COALESCE(e.price, 0) AS q
    FROM p_events e
),
p_fold(entity, n, a, r, reply) AS (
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
    FROM p_fold f JOIN p_numbered e ON e.customer_id = f.entity AND e.n = f.n + 1
),
p_ledger AS (
    SELECT e.*, f.reply, f.a, f.r,
           CASE WHEN f.entity IS NULL THEN 'unknown_entity'
                WHEN e.status IS NULL THEN 'null_status'
                WHEN e.status = 'ROLLBACK' AND e.source IS NULL THEN 'null_source' END AS error
    FROM p_numbered e LEFT JOIN p_fold f ON f.entity = e.customer_id AND f.n = e.n
),
s_events AS (
    SELECT DISTINCT seq, key, id, ts, customer_id, product_id, product_count, price, status, source
    FROM order_log
    WHERE product_id IS NOT NULL AND TRUE
),
s_numbered AS (
    SELECT e.*,
           row_number() OVER (PARTITION BY e.product_id ORDER BY e.seq) AS n,
           CASE WHEN e.status = 'NEW' THEN 1
                WHEN e.status = 'CONFIRMED' THEN 2
                WHEN e.status = 'ROLLBACK' AND e.source IS NOT NULL AND e.source <> 'STOCK' THEN 3
                ELSE 0 END AS act,
           COALESCE(e.product_count, 0) AS q
    FROM s_events e
),
s_fold(entity, n, a, r, reply) AS (
    SELECT id, 0::BIGINT, available_items, reserved_items, NULL::VARCHAR FROM product_stock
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
    FROM s_fold f JOIN s_numbered e ON e.product_id = f.entity AND e.n = f.n + 1
),
s_ledger AS (
    SELECT e.*, f.reply, f.a, f.r,
           CASE WHEN f.entity IS NULL THEN 'unknown_entity'
                WHEN e.status IS NULL THEN 'null_status'
                WHEN e.status = 'ROLLBACK' AND e.source IS NULL THEN 'null_source' END AS error
    FROM s_numbered e LEFT JOIN s_fold f ON f.entity = e.product_id AND f.n = e.n
)
SELECT 'PAYMENT' AS ledger, seq, id, customer_id AS entity_id, status, source, error AS reason
FROM p_ledger WHERE error IS NOT NULL
UNION ALL
SELECT 'STOCK' AS ledger, seq, id, product_id AS entity_id, status, source, error AS reason
FROM s_ledger WHERE error IS NOT NULL
