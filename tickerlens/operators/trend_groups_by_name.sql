-- Company names sharing three consecutive one-decimal change texts ('-0.0' differs from '0.0').
WITH ty AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(*) AS n,
         (min({'d': date, 'c': close})).c AS first_close,
         (max({'d': date, 'c': close})).c AS last_close,
         (min({'d': date, 'n': name})).n AS label
  FROM quotes WHERE date >= DATE '2000-01-01' AND close IS NOT NULL
  GROUP BY ticker, year(date)),
k AS (
  SELECT ticker, year, label, printf('%.1f', ((last_close - first_close) / first_close) * 100) AS change
  FROM ty WHERE n >= 2 AND first_close <> 0),
w AS (
  SELECT a.label, a.year AS year1, a.change AS pct1, b.change AS pct2, c.change AS pct3
  FROM k a JOIN k b ON a.ticker = b.ticker AND b.year = a.year + 1
           JOIN k c ON a.ticker = c.ticker AND c.year = a.year + 2)
SELECT year1, pct1, pct2, pct3, list_sort(list(label), 'ASC', 'NULLS FIRST') AS members
FROM w GROUP BY year1, pct1, pct2, pct3 HAVING count(*) >= 2
