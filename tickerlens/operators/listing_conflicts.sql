-- Tickers with two or more listing rows, their distinct rows and names.
WITH c AS (SELECT ticker, exchange, name, sector, industry, count(*) AS copies FROM stocks GROUP BY ALL)
SELECT ticker, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions,
       list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names
FROM c GROUP BY ticker HAVING sum(copies) >= 2
