-- Each ticker's change from its first to its last close over the whole data.
SELECT ticker,
       (min({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).d AS first_date,
       (max({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).d AS last_date,
       (min({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS first_close,
       (max({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS last_close,
       CASE WHEN first_close = 0 THEN NULL
            ELSE ((last_close - first_close) / first_close) * 100 END AS pct_change,
       CAST(count(DISTINCT year(date)) AS INTEGER) AS years
FROM quotes WHERE date IS NOT NULL
GROUP BY ticker HAVING count(close) > 0
