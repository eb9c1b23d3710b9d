"""DuckDB SQL equivalent of the final result of :mod:`feedpulse.streaming.delivery`."""

DELIVERY_OUTCOMES = """
    SELECT s.request_id, report, queued_at,
           IF(min(received_at) IS NULL, 'overdue', 'delivered') AS status,
           min(received_at) AS delivered_at
    FROM send_requests s LEFT JOIN delivery_receipts r ON r.request_id = s.request_id
         AND received_at BETWEEN queued_at AND queued_at + INTERVAL 3 MINUTE
    GROUP BY s.request_id, report, queued_at"""
