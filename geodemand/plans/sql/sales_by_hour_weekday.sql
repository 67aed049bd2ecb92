SELECT CAST(dayofweek(event_time) + 1 AS INTEGER) AS weekday,
       CAST(hour(event_time) AS INTEGER) AS hour,
       count(order_id) AS orders,
       CAST(sum(quantity_products) AS BIGINT) AS units
FROM timed
WHERE event_time IS NOT NULL
GROUP BY 1, 2
