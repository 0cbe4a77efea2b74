-- Yearly statistics per stock over the current feed bars joined to the listing.
WITH d AS (SELECT DISTINCT ON (delivery_id) * FROM price_deliveries),
cb AS (SELECT ticker, date,
              max({'r': received_at, 'i': delivery_id, 'open': open, 'close': close, 'low': low,
                   'high': high, 'volume': volume}) AS cur
       FROM d GROUP BY ticker, date),
quotes AS (
  SELECT cb.ticker, replace(s.name, ',', ' ') AS name,
         CASE WHEN s.sector = 'N/A' THEN NULL ELSE replace(s.sector, ',', ' ') END AS sector,
         CASE WHEN s.industry = 'N/A' THEN NULL ELSE replace(s.industry, ',', ' ') END AS industry,
         cb.cur.open AS open, cb.cur.close AS close, cb.cur.low AS low, cb.cur.high AS high,
         cb.cur.volume AS volume, cb.date AS date
  FROM cb JOIN stocks s ON cb.ticker = s.ticker),
s AS (
  SELECT ticker, name, CAST(year(date) AS INTEGER) AS year,
         (min({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS first_close,
         (max({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS last_close,
         min(low) AS min_price, max(high) AS max_price,
         CAST(sum(volume) AS BIGINT) AS total_volume, count(volume) AS n_volumes, count(*) AS n_quotes
  FROM quotes WHERE date IS NOT NULL
  GROUP BY ticker, name, year(date))
SELECT ticker, name, year, first_close, last_close,
       CAST(printf('%.2f', min_price) AS DOUBLE) AS min_price,
       CAST(printf('%.2f', max_price) AS DOUBLE) AS max_price,
       total_volume, n_quotes,
       CAST(printf('%.2f', CASE WHEN first_close = 0 THEN 0.0
                                ELSE ((last_close - first_close) / first_close) * 100 END) AS DOUBLE) AS pct_change,
       CAST(printf('%.2f', total_volume / NULLIF(n_volumes, 0)) AS DOUBLE) AS avg_volume
FROM s
