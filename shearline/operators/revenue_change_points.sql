, calendar AS (
    SELECT CAST(unnest(generate_series(CAST(MIN(sold_at) AS DATE), DATE '{as_of}', INTERVAL 1 DAY)) AS DATE) AS day FROM priced_sales
),
labelled AS (
    SELECT service, CAST(sold_at AS DATE) AS day, revenue FROM priced_sales WHERE service IS NOT NULL AND sold_at IS NOT NULL
    UNION ALL SELECT NULL, CAST(sold_at AS DATE), revenue FROM priced_sales WHERE sold_at IS NOT NULL
),
series AS (
    SELECT s.service, c.day, COALESCE(SUM(l.revenue), 0) AS revenue
    FROM (SELECT DISTINCT service FROM labelled) AS s CROSS JOIN calendar AS c
    LEFT JOIN labelled AS l ON l.service IS NOT DISTINCT FROM s.service AND l.day = c.day
    GROUP BY s.service, c.day
),
changes AS (
    SELECT *, sign(revenue - lag(revenue, 28) OVER (PARTITION BY service ORDER BY day)) AS direction FROM series
),
stretches AS (
    SELECT service, day, SUM(revenue) OVER before AS revenue_before, SUM(revenue) OVER after AS revenue_after,
           COUNT(*) OVER before AS n_before, COUNT(*) OVER after AS n_after,
           COUNT(*) FILTER (WHERE direction = 1) OVER after AS higher, COUNT(*) FILTER (WHERE direction = -1) OVER after AS lower
    FROM changes
    WINDOW before AS (PARTITION BY service ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
           after AS (PARTITION BY service ORDER BY day ROWS BETWEEN CURRENT ROW AND 27 FOLLOWING)
),
shifts AS (
    SELECT *, abs(revenue_after - revenue_before) AS size FROM stretches
    WHERE n_before = 28 AND n_after = 28 AND revenue_after <> revenue_before
      AND abs(revenue_after - revenue_before) * 5 >= revenue_before AND greatest(higher, lower) >= 22
)
SELECT service, day AS change_date, CAST(revenue_before AS DECIMAL(38,2)) AS revenue_before, CAST(revenue_after AS DECIMAL(38,2)) AS revenue_after
FROM shifts AS s
WHERE NOT EXISTS (
    SELECT 1 FROM shifts AS o
    WHERE o.service IS NOT DISTINCT FROM s.service AND o.day <> s.day AND abs(o.day - s.day) < 28
      AND (o.size > s.size OR (o.size = s.size AND o.day < s.day))
)
