-- Consecutive ids from 1 in arrival order (received_at, then request_id in byte order).
SELECT request_id, row_number() OVER (ORDER BY received_at, request_id) AS id
FROM (SELECT DISTINCT * FROM order_requests)
