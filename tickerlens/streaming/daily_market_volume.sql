-- Per bar date: summed volume of the current bars, bars, and bars with a close.
WITH d AS (SELECT DISTINCT ON (delivery_id) * FROM price_deliveries),
s AS (SELECT ticker, date, max({'r': received_at, 'i': delivery_id, 'close': close, 'volume': volume}) AS cur
      FROM d GROUP BY ticker, date)
SELECT date, CAST(sum(cur.volume) AS BIGINT) AS total_volume, count(*) AS tickers, count(cur.close) AS closes
FROM s GROUP BY date
