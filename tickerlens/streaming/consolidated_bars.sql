WITH newest AS (
    SELECT * FROM (SELECT DISTINCT * FROM vendor_deliveries)
    QUALIFY row_number() OVER (PARTITION BY vendor_id, ticker, date ORDER BY received_at DESC, delivery_id DESC) = 1
), usable AS (
    SELECT n.*, p.precedence
    FROM newest n LEFT JOIN vendor_precedence p ON p.vendor_id = n.vendor_id
    WHERE n.close IS NOT NULL
)
SELECT ticker, date, vendor_id, delivery_id, open, close, low, high, volume, received_at,
       count(*) OVER (PARTITION BY ticker, date) AS candidates
FROM usable
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY precedence NULLS LAST, vendor_id) = 1
