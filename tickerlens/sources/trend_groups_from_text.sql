-- Shared three-year trend patterns over the good export lines.
WITH quotes AS (SELECT row_id, ticker, name, sector, industry, open, close, low, high, volume, date FROM (
WITH c AS (
  SELECT file, line_no, trim(regexp_replace(value, '\r$', '')) AS clean FROM quote_lines),
f AS (SELECT file, line_no, clean, string_split(clean, ',') AS x FROM c
      WHERE clean <> ',ticker,name,sector,industry,open,close,low,high,volume,date'),
g AS (
  SELECT * FROM f
  WHERE len(x) >= 11
    AND regexp_full_match(x[1], '-?[0-9]+') AND TRY_CAST(x[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(x[10], '-?[0-9]+') AND TRY_CAST(x[10] AS BIGINT) IS NOT NULL
    AND regexp_full_match(x[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x[6] AS DOUBLE))
    AND regexp_full_match(x[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x[7] AS DOUBLE))
    AND regexp_full_match(x[8], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x[8] AS DOUBLE))
    AND regexp_full_match(x[9], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x[9] AS DOUBLE))
    AND regexp_full_match(x[11], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(x[11], '%Y-%m-%d') IS NOT NULL)
SELECT file, line_no, CAST(x[1] AS BIGINT) AS row_id, NULLIF(x[2], '') AS ticker, NULLIF(x[3], '') AS name,
       NULLIF(x[4], '') AS sector, NULLIF(x[5], '') AS industry,
       CAST(x[6] AS DOUBLE) AS open, CAST(x[7] AS DOUBLE) AS close, CAST(x[8] AS DOUBLE) AS low,
       CAST(x[9] AS DOUBLE) AS high, CAST(x[10] AS BIGINT) AS volume, CAST(strptime(x[11], '%Y-%m-%d') AS DATE) AS date
FROM g
) parsed),
ty AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(*) AS n,
         (min({'d': date, 'c': close})).c AS first_close,
         (max({'d': date, 'c': close})).c AS last_close
  FROM quotes WHERE date >= DATE '2000-01-01' AND close IS NOT NULL
  GROUP BY ticker, year(date)),
k AS (
  SELECT ticker, year,
         CAST(printf('%.1f', ((last_close - first_close) / first_close) * 100) AS DOUBLE) + 0.0 AS change
  FROM ty WHERE n >= 3 AND first_close <> 0),
w AS (
  SELECT a.ticker, a.year AS year1, a.change AS pct1, b.change AS pct2, c.change AS pct3
  FROM k a JOIN k b ON a.ticker = b.ticker AND b.year = a.year + 1
           JOIN k c ON a.ticker = c.ticker AND c.year = a.year + 2)
SELECT year1, pct1, pct2, pct3, list_sort(list(ticker)) AS members
FROM w GROUP BY year1, pct1, pct2, pct3 HAVING count(*) >= 2
