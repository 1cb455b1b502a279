WITH RECURSIVE links AS (
    SELECT DISTINCT as_text(customer_id) AS account, as_text(customer_unique_id) AS person
    FROM (SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM past_customers)
    WHERE account IS NOT NULL
), reached (account, origin) AS (
    SELECT account, account FROM links
    UNION
    SELECT b.account, min(r.origin)
    FROM reached r JOIN links a USING (account) JOIN links b USING (person)
    GROUP BY b.account
)
SELECT account AS customer_id, min(origin) AS group_id,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY account
