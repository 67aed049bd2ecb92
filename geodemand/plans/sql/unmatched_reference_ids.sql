, checks AS (
    SELECT 'customer' AS kind, k.customer_id AS id_text, k.quantity_products,
           CASE WHEN k.customer_id IS NULL THEN 'null'
                WHEN NOT regexp_full_match(k.customer_id, '[0-9]+') THEN 'malformed'
                WHEN NOT EXISTS (SELECT 1 FROM customer_master m
                                 WHERE m.customer_id = TRY_CAST(k.customer_id AS BIGINT)) THEN 'unknown'
           END AS cause
    FROM kept k
    UNION ALL
    SELECT 'employee', k.employee_id, k.quantity_products,
           CASE WHEN k.employee_id IS NULL THEN 'null'
                WHEN NOT regexp_full_match(k.employee_id, '[0-9]+') THEN 'malformed'
                WHEN NOT EXISTS (SELECT 1 FROM employee_master m
                                 WHERE m.employee_id = TRY_CAST(k.employee_id AS BIGINT)) THEN 'unknown'
           END
    FROM kept k
)
SELECT kind, cause,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT id_text) + max(CASE WHEN id_text IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_ids,
       CAST(sum(quantity_products) AS BIGINT) AS units
FROM checks WHERE cause IS NOT NULL
GROUP BY kind, cause
