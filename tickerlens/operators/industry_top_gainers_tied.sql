-- Every stock reaching its industry-year's highest yearly change, across sectors.
WITH ty AS (
  SELECT industry, ticker, CAST(year(date) AS INTEGER) AS year,
         (min({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS first_close,
         (max({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS last_close
  FROM quotes WHERE date IS NOT NULL AND industry IS NOT NULL GROUP BY industry, ticker, year(date)),
tp AS (
  SELECT industry, year, ticker, CASE WHEN first_close = 0 THEN NULL
                                      ELSE ((last_close - first_close) / first_close) * 100 END AS pct_change
  FROM ty)
SELECT industry, year, ticker, pct_change FROM tp
WHERE pct_change = (SELECT max(t2.pct_change) FROM tp t2 WHERE t2.industry = tp.industry AND t2.year = tp.year)
