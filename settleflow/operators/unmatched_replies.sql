-- Replies with no reply of the other topic for the same key within 10 s.
SELECT r.seq, r.topic, r.key, r.ts, r.status
FROM reply_log r
WHERE r.topic IN ('payment-orders', 'stock-orders')
  AND NOT EXISTS (
    SELECT 1 FROM reply_log o
    WHERE o.key = r.key
      AND o.topic IN ('payment-orders', 'stock-orders') AND o.topic <> r.topic
      AND abs(epoch_us(o.ts) - epoch_us(r.ts)) <= 10000000
  )
