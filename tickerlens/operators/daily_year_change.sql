-- Each dated quote with its ticker-year's first close, last close and change.
WITH ty AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year,
         (min({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS year_first_close,
         (max({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS year_last_close
  FROM quotes WHERE date IS NOT NULL GROUP BY ticker, year(date))
SELECT q.row_id, q.ticker, q.date, q.close, CAST(year(q.date) AS INTEGER) AS year,
       ty.year_first_close, ty.year_last_close,
       CASE WHEN ty.year_first_close = 0 THEN NULL
            ELSE ((ty.year_last_close - ty.year_first_close) / ty.year_first_close) * 100 END AS year_pct_change
FROM quotes q JOIN ty ON q.ticker = ty.ticker AND CAST(year(q.date) AS INTEGER) = ty.year
WHERE q.date IS NOT NULL
