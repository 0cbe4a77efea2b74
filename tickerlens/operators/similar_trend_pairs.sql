-- Pairs of tickers whose unrounded yearly changes stay within 1.0 point over three consecutive years.
WITH ty AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(*) AS n,
         (min({'d': date, 'c': close})).c AS first_close,
         (max({'d': date, 'c': close})).c AS last_close
  FROM quotes WHERE date >= DATE '2000-01-01' AND close IS NOT NULL
  GROUP BY ticker, year(date)),
k AS (
  SELECT ticker, year, ((last_close - first_close) / first_close) * 100 AS change
  FROM ty WHERE n >= 3 AND first_close <> 0),
w AS (
  SELECT a.ticker, a.year AS year1, a.change AS p1, b.change AS p2, c.change AS p3
  FROM k a JOIN k b ON a.ticker = b.ticker AND b.year = a.year + 1
           JOIN k c ON a.ticker = c.ticker AND c.year = a.year + 2)
SELECT x.ticker AS ticker_a, y.ticker AS ticker_b, x.year1,
       greatest(abs(x.p1 - y.p1), abs(x.p2 - y.p2), abs(x.p3 - y.p3)) AS max_gap
FROM w x JOIN w y ON x.year1 = y.year1 AND x.ticker < y.ticker
WHERE abs(x.p1 - y.p1) <= 1.0 AND abs(x.p2 - y.p2) <= 1.0 AND abs(x.p3 - y.p3) <= 1.0
