SELECT category, payment_type, count(*) AS orders,
       (round(10 * sum(installments) / count(*)) / 10)::DECIMAL(18, 1) AS avg_installments
FROM described_lines
WHERE product_id IS NOT NULL AND payment_type IS NOT NULL
GROUP BY ALL
ORDER BY category, orders DESC, payment_type
