-- Distinct deliveries that cannot update a bar, with the failed checks in order.
WITH d AS (SELECT DISTINCT ON (delivery_id) * FROM price_deliveries),
r AS (
  SELECT delivery_id, ticker, date, received_at, list_filter([
      CASE WHEN open IS NULL OR close IS NULL OR low IS NULL OR high IS NULL OR volume IS NULL THEN 'missing_value' END,
      CASE WHEN close <= 0 THEN 'zero_close' END,
      CASE WHEN low > high THEN 'low_above_high' END], lambda x: x IS NOT NULL) AS reasons
  FROM d)
SELECT * FROM r WHERE len(reasons) > 0
