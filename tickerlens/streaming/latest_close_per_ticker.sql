-- Each ticker's latest known close across the price file and the current feed bars.
WITH d AS (SELECT DISTINCT ON (delivery_id) * FROM price_deliveries),
s AS (SELECT ticker, date, max({'r': received_at, 'i': delivery_id, 'close': close}) AS cur
      FROM d GROUP BY ticker, date),
c AS (
  SELECT p.ticker, p.date, p.close FROM prices p
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.ticker = p.ticker AND s.date = p.date)
  UNION ALL
  SELECT ticker, date, cur.close FROM s)
SELECT ticker, (max({'d': date, 'c': close})).d AS last_date, (max({'d': date, 'c': close})).c AS last_close
FROM c WHERE close IS NOT NULL GROUP BY ticker
