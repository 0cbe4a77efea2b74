-- The ten best yearly changes per year, ties to the smaller ticker.
WITH ty AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year,
         (min({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS first_close,
         (max({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS last_close
  FROM quotes WHERE date IS NOT NULL GROUP BY ticker, year(date)),
tp AS (
  SELECT ticker, year, CASE WHEN first_close = 0 THEN 0.0
                            ELSE ((last_close - first_close) / first_close) * 100 END AS pct_change
  FROM ty WHERE first_close IS NOT NULL),
r AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY pct_change DESC, ticker ASC) AS INTEGER) AS rank,
         ticker, pct_change FROM tp)
SELECT * FROM r WHERE rank <= 10
