SELECT order_id,
       CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT v) AS BIGINT) AS versions,
       min(arrived_at) AT TIME ZONE 'UTC' AS first_arrival,
       max(arrived_at) AT TIME ZONE 'UTC' AS last_arrival,
       CAST(min(quantity_products) AS INTEGER) AS quantity_min,
       CAST(max(quantity_products) AS INTEGER) AS quantity_max
FROM (
    SELECT *, dense_rank() OVER (
        PARTITION BY order_id
        ORDER BY customer_id, employee_id, quantity_products, date, latitude, longitude) AS v
    FROM order_feed WHERE order_id IS NOT NULL
)
GROUP BY order_id
HAVING count(DISTINCT v) >= 2
