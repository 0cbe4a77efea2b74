-- Each delivery once.
SELECT DISTINCT ON (delivery_id) delivery_id, ticker, date, open, close, adj_close, low, high, volume, received_at
FROM price_deliveries
