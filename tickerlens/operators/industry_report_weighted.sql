-- Quote-weighted industry change with every tied gainer and volume leader per (industry, year).
WITH ty AS (
  SELECT sector, industry, ticker, CAST(year(date) AS INTEGER) AS year,
         (min({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS first_close,
         (max({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS last_close,
         CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS n_quotes
  FROM quotes WHERE date IS NOT NULL AND industry IS NOT NULL
  GROUP BY sector, industry, ticker, year(date)),
tp AS (
  SELECT *, CASE WHEN first_close = 0 THEN NULL
                 ELSE ((last_close - first_close) / first_close) * 100 END AS pct_change FROM ty),
ch AS (
  SELECT sector, industry, year,
         CASE WHEN sum(first_close * n_quotes) = 0 THEN NULL
              ELSE ((sum(last_close * n_quotes) - sum(first_close * n_quotes)) / sum(first_close * n_quotes)) * 100
         END AS industry_pct_change
  FROM tp GROUP BY sector, industry, year),
g AS (
  SELECT industry, year, ticker AS top_gainer, pct_change AS top_gainer_pct FROM tp
  WHERE pct_change = (SELECT max(t2.pct_change) FROM tp t2 WHERE t2.industry = tp.industry AND t2.year = tp.year)),
v AS (
  SELECT industry, year, ticker AS top_volume_ticker, total_volume AS top_volume FROM tp
  WHERE total_volume = (SELECT max(t2.total_volume) FROM tp t2 WHERE t2.industry = tp.industry AND t2.year = tp.year))
SELECT DISTINCT ch.sector, ch.industry, ch.year, ch.industry_pct_change,
       g.top_gainer, g.top_gainer_pct, v.top_volume_ticker, v.top_volume
FROM ch JOIN g ON ch.industry = g.industry AND ch.year = g.year
        JOIN v ON ch.industry = v.industry AND ch.year = v.year
