, stats AS (
    SELECT TRY_CAST(customer_id AS BIGINT) AS cid,
           min(event_time) AS first_time, max(event_time) AS last_time,
           count(order_id) AS total_orders,
           CAST(sum(quantity_products) AS BIGINT) AS total_products,
           CAST(min(quantity_products) AS INTEGER) AS min_q,
           CAST(max(quantity_products) AS INTEGER) AS max_q
    FROM timed
    WHERE regexp_full_match(customer_id, '[0-9]+') AND TRY_CAST(customer_id AS BIGINT) IS NOT NULL
    GROUP BY 1
)
SELECT c.customer_id, c.name, c.phone, c.email, c.address,
       s.first_time AS first_purchase, s.last_time AS last_purchase,
       s.total_orders, s.total_products,
       s.min_q AS min_quantity_sold, s.max_q AS max_quantity_sold,
       TIMESTAMP '2025-06-30 23:59:59' AS load_date,
       CAST(date_diff('day', CAST(s.first_time AS DATE), DATE '2025-06-30') AS INTEGER) AS days_as_customer
FROM customer_master c JOIN stats s ON c.customer_id = s.cid
