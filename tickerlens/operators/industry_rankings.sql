-- Rank of each stock within its industry-year by yearly change and by total volume.
WITH ty AS (
  SELECT industry, ticker, CAST(year(date) AS INTEGER) AS year,
         (min({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS first_close,
         (max({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS last_close,
         CAST(sum(volume) AS BIGINT) AS total_volume
  FROM quotes WHERE date IS NOT NULL AND industry IS NOT NULL GROUP BY industry, ticker, year(date)),
tp AS (
  SELECT industry, year, ticker, total_volume,
         CASE WHEN first_close = 0 THEN NULL ELSE ((last_close - first_close) / first_close) * 100 END AS pct_change
  FROM ty)
SELECT industry, year, ticker, pct_change,
       CASE WHEN pct_change IS NULL THEN NULL ELSE CAST(1 + (SELECT count(*) FROM tp t2
            WHERE t2.industry = tp.industry AND t2.year = tp.year AND t2.pct_change > tp.pct_change) AS INTEGER) END AS change_rank,
       total_volume,
       CASE WHEN total_volume IS NULL THEN NULL ELSE CAST(1 + (SELECT count(*) FROM tp t2
            WHERE t2.industry = tp.industry AND t2.year = tp.year AND t2.total_volume > tp.total_volume) AS INTEGER) END AS volume_rank
FROM tp
