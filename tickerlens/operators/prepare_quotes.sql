-- The merged quote table: listing joined to prices, cleaned, numbered from 0.
WITH m AS (
  SELECT p.ticker, replace(s.name, ',', ' ') AS name,
         CASE WHEN s.sector = 'N/A' THEN NULL ELSE replace(s.sector, ',', ' ') END AS sector,
         CASE WHEN s.industry = 'N/A' THEN NULL ELSE replace(s.industry, ',', ' ') END AS industry,
         p.open, p.close, p.low, p.high, p.volume, p.date
  FROM prices p JOIN stocks s ON p.ticker = s.ticker)
SELECT row_number() OVER (ORDER BY ticker NULLS FIRST, date NULLS FIRST, name NULLS FIRST, sector NULLS FIRST,
        industry NULLS FIRST, close NULLS FIRST, open NULLS FIRST, low NULLS FIRST, high NULLS FIRST,
        volume NULLS FIRST) - 1 AS row_id,
       ticker, name, sector, industry, open, close, low, high, volume, date
FROM m
