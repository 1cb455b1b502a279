WITH days AS (
    SELECT range::DATE AS d FROM range(DATE '1678-01-01', DATE '2262-01-01', INTERVAL 1 DAY)
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date,
       day(d)::INTEGER AS day, month(d)::INTEGER AS month, monthname(d) AS month_name,
       quarter(d)::INTEGER AS quarter, year(d)::INTEGER AS year, dayname(d) AS day_of_week,
       isodow(d) > 5 AS is_weekend, year(d) NOT BETWEEN 2016 AND 2020 AS added
FROM days
WHERE year(d) BETWEEN 2016 AND 2020
   OR year(d) IN (SELECT year(order_purchase_timestamp) FROM clean_orders)
   OR year(d) IN (SELECT year(order_delivered_customer_date) FROM clean_orders)
