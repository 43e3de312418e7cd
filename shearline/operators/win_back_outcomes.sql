, visit_days AS (
    SELECT DISTINCT customer_id, CAST(sold_at AS DATE) AS day FROM priced_sales
    WHERE sold_at IS NOT NULL AND customer_id IS NOT NULL AND customer_id <> ''
),
gaps AS (
    SELECT customer_id, day AS prev, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next FROM visit_days
),
checkpoints AS (
    SELECT CAST(last_day(m) AS DATE) AS checkpoint_day
    FROM (SELECT MIN(day) AS first_day FROM visit_days) b,
         range(CAST(date_trunc('month', b.first_day) AS TIMESTAMP), CAST(DATE '{as_of}' AS TIMESTAMP), INTERVAL 1 MONTH) t(m)
    WHERE CAST(last_day(m) AS DATE) + 30 <= DATE '{as_of}'
)
SELECT c.checkpoint_day, CAST(COUNT(*) AS BIGINT) AS lapsed,
       CAST(COUNT(*) FILTER (WHERE g.next IS NOT NULL AND g.next <= c.checkpoint_day + 30) AS BIGINT) AS returned,
       COUNT(*) FILTER (WHERE g.next IS NOT NULL AND g.next <= c.checkpoint_day + 30) / COUNT(*) AS return_rate
FROM checkpoints c JOIN gaps g ON g.prev + 31 <= c.checkpoint_day AND (g.next IS NULL OR c.checkpoint_day < g.next)
GROUP BY c.checkpoint_day
