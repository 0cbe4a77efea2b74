-- The first ten quotes in ticker and date order, numbered from 1.
SELECT CAST(row_number() OVER (ORDER BY ticker NULLS FIRST, date NULLS FIRST, row_id NULLS FIRST, name NULLS FIRST,
        sector NULLS FIRST, industry NULLS FIRST, open NULLS FIRST, close NULLS FIRST, low NULLS FIRST,
        high NULLS FIRST, volume NULLS FIRST) AS INTEGER) AS position,
       row_id, ticker, name, sector, industry, open, close, low, high, volume, date
FROM quotes
ORDER BY position LIMIT 10
