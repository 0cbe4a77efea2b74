-- The industry report as eight tab-separated fields, the industry change at two decimals.
WITH ty AS (
  SELECT sector, industry, ticker, CAST(year(date) AS INTEGER) AS year,
         (min({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS first_close,
         (max({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS last_close,
         CAST(sum(volume) AS BIGINT) AS total_volume
  FROM quotes WHERE date IS NOT NULL
  GROUP BY sector, industry, ticker, year(date)),
tp AS (
  SELECT *, CASE WHEN first_close = 0 THEN 0.0
                 ELSE ((last_close - first_close) / first_close) * 100 END AS pct_change FROM ty),
rep AS (
  SELECT sector, industry, year,
         CASE WHEN sum(first_close) = 0 THEN NULL
              ELSE ((sum(last_close) - sum(first_close)) / sum(first_close)) * 100 END AS chg,
         (min({'n': -pct_change, 't': ticker, 'p': pct_change}) FILTER (WHERE pct_change IS NOT NULL)).t AS g,
         (min({'n': -pct_change, 't': ticker, 'p': pct_change}) FILTER (WHERE pct_change IS NOT NULL)).p AS gp,
         (min({'n': -total_volume, 't': ticker}) FILTER (WHERE total_volume IS NOT NULL)).t AS v,
         -(min({'n': -total_volume, 't': ticker}) FILTER (WHERE total_volume IS NOT NULL)).n AS vv
  FROM tp GROUP BY sector, industry, year)
SELECT sector, industry, year,
       coalesce(sector, '') || chr(9) || coalesce(industry, '') || chr(9) || year || chr(9)
       || coalesce(printf('%.2f', chg), 'None') || chr(9) || coalesce(g, 'None') || chr(9)
       || coalesce(CAST(gp AS VARCHAR), 'None') || chr(9) || coalesce(v, 'None') || chr(9)
       || coalesce(CAST(vv AS VARCHAR), 'None') AS value
FROM rep
