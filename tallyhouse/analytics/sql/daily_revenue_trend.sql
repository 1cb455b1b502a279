WITH daily AS (
    SELECT customer_state, order_date, sum(revenue) AS revenue
    FROM sold_lines WHERE customer_state IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT customer_state, first_day,
           unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT DISTINCT customer_state, min(order_date) OVER () AS first_day,
               max(order_date) OVER () AS last_day
        FROM daily
    )
), lagged AS (
    SELECT g.*, g.day - d.order_date AS age, d.revenue AS amount
    FROM grid g LEFT JOIN daily d
        ON d.customer_state = g.customer_state AND d.order_date BETWEEN g.day - 366 AND g.day
)
SELECT customer_state, day AS order_date,
       sum(if(age = 0, amount, 0))::DECIMAL(18, 2) AS revenue,
       sum(if(age < 7, amount, 0))::DECIMAL(18, 2) AS revenue_7d,
       sum(if(age < 28, amount, 0))::DECIMAL(18, 2) AS revenue_28d,
       sum(if(age < dayofyear(day), amount, 0))::DECIMAL(18, 2) AS revenue_ytd,
       if(day - 364 < first_day, NULL, sum(if(age = 364, amount, 0)))::DECIMAL(18, 2)
           AS revenue_prior_year
FROM lagged
GROUP BY customer_state, day, first_day
