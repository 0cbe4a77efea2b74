WITH newest AS (
    SELECT * FROM (SELECT DISTINCT * FROM vendor_deliveries)
    QUALIFY row_number() OVER (PARTITION BY vendor_id, ticker, date ORDER BY received_at DESC, delivery_id DESC) = 1
), chosen AS (
    SELECT n.ticker, n.date, n.vendor_id, n.close, count(*) OVER (PARTITION BY n.ticker, n.date) AS candidates
    FROM newest n LEFT JOIN vendor_precedence p ON p.vendor_id = n.vendor_id
    WHERE n.close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY n.ticker, n.date ORDER BY p.precedence NULLS LAST, n.vendor_id) = 1
), bars AS (
    SELECT n.vendor_id, count(*) AS bars,
           count(*) FILTER (c.vendor_id = n.vendor_id) AS chosen,
           count(*) FILTER (n.close IS NOT NULL AND c.candidates = 1) AS sole,
           count(*) FILTER (n.close <> c.close) AS differing
    FROM newest n LEFT JOIN chosen c ON c.ticker = n.ticker AND c.date = n.date
    GROUP BY n.vendor_id
), vendors AS (
    SELECT vendor_id FROM vendor_precedence UNION SELECT vendor_id FROM vendor_deliveries
)
SELECT v.vendor_id, p.name,
       (SELECT count(DISTINCT d.delivery_id) FROM vendor_deliveries d WHERE d.vendor_id = v.vendor_id) AS deliveries,
       coalesce(b.bars, 0) AS bars, coalesce(b.chosen, 0) AS chosen,
       coalesce(b.sole, 0) AS sole, coalesce(b.differing, 0) AS differing
FROM vendors v
LEFT JOIN vendor_precedence p ON p.vendor_id = v.vendor_id
LEFT JOIN bars b ON b.vendor_id = v.vendor_id
