WITH q AS (SELECT sector, industry, year(date)::INT AS year, ticker, volume FROM quotes)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(sector) = 0 THEN 'sector' END,
                                 CASE WHEN grouping(industry) = 0 THEN 'industry' END,
                                 CASE WHEN grouping(year) = 0 THEN 'year' END), ''), 'all') AS level,
       sector, industry, year, count(DISTINCT ticker) AS tickers, count(*) AS quotes, sum(volume)::BIGINT AS total_volume
FROM q GROUP BY CUBE (sector, industry, year)
