-- Ticker-days delivered in more than one version, with first and final close.
WITH d AS (SELECT DISTINCT ON (delivery_id) * FROM price_deliveries),
s AS (SELECT ticker, date, count(*) AS versions,
             min({'r': received_at, 'i': delivery_id, 'c': close}) AS f,
             max({'r': received_at, 'i': delivery_id, 'c': close}) AS l
      FROM d GROUP BY ticker, date)
SELECT ticker, date, versions, f.c AS first_close, l.c AS final_close, l.c - f.c AS close_change
FROM s WHERE versions >= 2
