-- Price rows failing a check, with the failed checks in order.
WITH r AS (
  SELECT *, list_filter([
      CASE WHEN open IS NULL OR close IS NULL OR low IS NULL OR high IS NULL OR volume IS NULL THEN 'missing_value' END,
      CASE WHEN close <= 0 THEN 'zero_close' END,
      CASE WHEN low > high THEN 'low_above_high' END], lambda x: x IS NOT NULL) AS reasons
  FROM prices)
SELECT ticker, open, close, adj_close, low, high, volume, date, reasons FROM r WHERE len(reasons) > 0
