, totals AS (
    SELECT employee_id, CAST(sum(quantity_products) AS BIGINT) AS total_products
    FROM kept GROUP BY employee_id
),
ranked AS (
    SELECT total_products,
           count(*) OVER (ORDER BY total_products RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below,
           count(*) OVER () AS n
    FROM totals WHERE total_products IS NOT NULL
),
cuts AS (
    SELECT min(total_products) FILTER (WHERE 4 * at_or_below >= n) AS q1,
           min(total_products) FILTER (WHERE 2 * at_or_below >= n) AS q2,
           min(total_products) FILTER (WHERE 4 * at_or_below >= 3 * n) AS q3
    FROM ranked
)
SELECT t.employee_id, t.total_products,
       CAST(CASE WHEN t.total_products > c.q3 THEN 1
                 WHEN t.total_products > c.q2 THEN 2
                 WHEN t.total_products > c.q1 THEN 3
                 ELSE 4 END AS INTEGER) AS performance_quartile,
       e.name, e.comission,
       round(t.total_products * 2000 * e.comission, 2) AS commission_amount
FROM totals t CROSS JOIN cuts c
LEFT JOIN employee_master e
       ON regexp_full_match(t.employee_id, '[0-9]+') AND TRY_CAST(t.employee_id AS BIGINT) = e.employee_id
