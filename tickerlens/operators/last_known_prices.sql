WITH v AS (SELECT DISTINCT * FROM vendor_deliveries), p AS (SELECT DISTINCT * FROM price_deliveries WHERE close IS NOT NULL)
SELECT v.delivery_id, v.vendor_id, v.ticker, v.date, v.close, v.received_at,
       p.delivery_id AS known_delivery_id, p.date AS known_date, p.close AS known_close
FROM v LEFT JOIN p ON p.ticker = v.ticker AND p.received_at <= v.received_at
QUALIFY row_number() OVER (PARTITION BY v.delivery_id ORDER BY p.date DESC, p.received_at DESC, p.delivery_id DESC) = 1
