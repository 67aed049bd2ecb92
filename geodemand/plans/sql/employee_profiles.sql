, stats AS (
    SELECT TRY_CAST(employee_id AS BIGINT) AS eid,
           min(event_time) AS first_time, max(event_time) AS last_time,
           count(order_id) AS total_orders,
           CAST(sum(quantity_products) AS BIGINT) AS total_products,
           CAST(min(quantity_products) AS INTEGER) AS min_q,
           CAST(max(quantity_products) AS INTEGER) AS max_q
    FROM timed
    WHERE regexp_full_match(employee_id, '[0-9]+') AND TRY_CAST(employee_id AS BIGINT) IS NOT NULL
    GROUP BY 1
)
SELECT e.employee_id, e.name, e.phone, e.email, e.address, e.comission,
       s.first_time AS first_sale, s.last_time AS last_sale,
       s.total_orders, s.total_products,
       s.min_q AS min_quantity_sold, s.max_q AS max_quantity_sold,
       CASE WHEN s.eid IS NOT NULL THEN TIMESTAMP '2025-06-30 23:59:59' END AS load_date,
       CAST(date_diff('day', CAST(s.first_time AS DATE), DATE '2025-06-30') AS INTEGER) AS days_since_first_sale
FROM employee_master e LEFT JOIN stats s ON e.employee_id = s.eid
