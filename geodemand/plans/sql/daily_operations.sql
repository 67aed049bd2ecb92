SELECT CAST(event_time AS DATE) AS approved_date,
       count(order_id) AS total_orders,
       CAST(sum(quantity_products) AS BIGINT) AS total_products,
       CASE WHEN count(order_id) > 0 AND sum(quantity_products) IS NOT NULL
            THEN ((200 * sum(quantity_products) + count(order_id)) // (2 * count(order_id)))::DOUBLE / 100
       END AS avg_products_per_order
FROM timed
GROUP BY 1
