WITH closes AS (
    SELECT ticker, date, max(close) AS close FROM prices WHERE close > 0 GROUP BY ticker, date
), month_ends AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month, arg_max(close, date) AS close FROM closes GROUP BY ALL
), scored AS (
    SELECT c.ticker, c.month, p.close / q.close AS score, c.close / p.close - 1 AS r
    FROM month_ends c
    JOIN month_ends p ON p.ticker = c.ticker AND p.month = c.month - INTERVAL 1 MONTH
    JOIN month_ends q ON q.ticker = c.ticker AND q.month = c.month - INTERVAL 13 MONTH
), ranked AS (
    SELECT month, r, row_number() OVER (PARTITION BY month ORDER BY score DESC, ticker)
                     <= ceil(count(*) OVER (PARTITION BY month) / 10) AS wins
    FROM scored
), months AS (
    SELECT month, count(*) AS stocks, count(*) FILTER (wins) AS winners, avg(r) AS market_return, avg(r) FILTER (wins) AS winners_return
    FROM ranked GROUP BY month
)
SELECT month, stocks, winners, market_return, winners_return,
       product(1 + market_return) OVER (ORDER BY month) AS market_value,
       product(1 + winners_return) OVER (ORDER BY month) AS winners_value
FROM months
