-- Prices with each (ticker, date) that has a current feed bar replaced by it.
WITH d AS (SELECT DISTINCT ON (delivery_id) * FROM price_deliveries),
s AS (SELECT ticker, date,
             max({'r': received_at, 'i': delivery_id, 'open': open, 'close': close, 'adj_close': adj_close,
                  'low': low, 'high': high, 'volume': volume}) AS cur
      FROM d GROUP BY ticker, date)
SELECT p.ticker, p.open, p.close, p.adj_close, p.low, p.high, p.volume, p.date
FROM prices p WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.ticker = p.ticker AND s.date = p.date)
UNION ALL
SELECT ticker, cur.open, cur.close, cur.adj_close, cur.low, cur.high, cur.volume, date FROM s
