-- Each quotes column with its type, non-NULL count and the table's row count.
SELECT * FROM (VALUES
  ('row_id', 'bigint', (SELECT count(row_id) FROM quotes)),
  ('ticker', 'string', (SELECT count(ticker) FROM quotes)),
  ('name', 'string', (SELECT count(name) FROM quotes)),
  ('sector', 'string', (SELECT count(sector) FROM quotes)),
  ('industry', 'string', (SELECT count(industry) FROM quotes)),
  ('open', 'double', (SELECT count(open) FROM quotes)),
  ('close', 'double', (SELECT count(close) FROM quotes)),
  ('low', 'double', (SELECT count(low) FROM quotes)),
  ('high', 'double', (SELECT count(high) FROM quotes)),
  ('volume', 'bigint', (SELECT count(volume) FROM quotes)),
  ('date', 'date', (SELECT count(date) FROM quotes))) AS t("column", "type", non_null),
  (SELECT count(*) AS n_rows FROM quotes)
