-- Three-consecutive-year windows of one-decimal yearly changes from 2000, per ticker.
WITH ty AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(*) AS n,
         (min({'d': date, 'c': close})).c AS first_close,
         (max({'d': date, 'c': close})).c AS last_close
  FROM quotes WHERE date >= DATE '2000-01-01' AND close IS NOT NULL
  GROUP BY ticker, year(date)),
k AS (
  SELECT ticker, year,
         CAST(printf('%.1f', ((last_close - first_close) / first_close) * 100) AS DOUBLE) + 0.0 AS change
  FROM ty WHERE n >= 3 AND first_close <> 0)
SELECT a.ticker, a.year AS year1, a.change AS pct1, b.change AS pct2, c.change AS pct3
FROM k a JOIN k b ON a.ticker = b.ticker AND b.year = a.year + 1
         JOIN k c ON a.ticker = c.ticker AND c.year = a.year + 2
