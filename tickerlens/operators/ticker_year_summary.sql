-- Each ticker-year's first/last dates and closes, price range, volume and count.
SELECT ticker, CAST(year(date) AS INTEGER) AS year,
       min(date) AS first_date, max(date) AS last_date,
       (min({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS first_close,
       (max({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS last_close,
       min(low) AS min_low, max(high) AS max_high,
       CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS n_quotes
FROM quotes WHERE date IS NOT NULL
GROUP BY ticker, year(date)
