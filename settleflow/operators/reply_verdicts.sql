-- Verdicts of captured reply pairs whose two statuses are present.
SELECT p.key AS id, p.seq AS payment_seq, s.seq AS stock_seq,
       p.customer_id, p.product_id, p.product_count, p.price,
       CASE WHEN p.status = 'ACCEPT' AND s.status = 'ACCEPT' THEN 'CONFIRMED'
            WHEN p.status = 'REJECT' AND s.status = 'REJECT' THEN 'REJECTED'
            WHEN p.status = 'REJECT' OR s.status = 'REJECT' THEN 'ROLLBACK' END AS status,
       CASE WHEN p.status = 'REJECT' AND s.status = 'REJECT' THEN NULL
            WHEN p.status = 'REJECT' THEN 'PAYMENT'
            WHEN s.status = 'REJECT' THEN 'STOCK' END AS source,
       greatest(p.ts, s.ts) AS ts
FROM reply_log p
JOIN reply_log s ON p.key = s.key AND abs(epoch_us(p.ts) - epoch_us(s.ts)) <= 10000000
WHERE p.topic = 'payment-orders' AND s.topic = 'stock-orders'
  AND p.status IS NOT NULL AND s.status IS NOT NULL
