-- Payment/stock reply pairs of one key sent at most 10 s apart, inclusive.
SELECT p.key, p.seq AS payment_seq, s.seq AS stock_seq, p.ts AS payment_ts, s.ts AS stock_ts,
       p.status AS payment_status, s.status AS stock_status
FROM reply_log p
JOIN reply_log s ON p.key = s.key AND abs(epoch_us(p.ts) - epoch_us(s.ts)) <= 10000000
WHERE p.topic = 'payment-orders' AND s.topic = 'stock-orders'
