SELECT delivery_id, ticker, date, open, close, adj_close, low, high, volume, received_at AS known_from,
       lead(received_at) OVER (PARTITION BY ticker, date ORDER BY received_at, delivery_id) AS known_to
FROM (SELECT DISTINCT * FROM price_deliveries)
