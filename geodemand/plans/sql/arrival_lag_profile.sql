, lags AS (
    SELECT CAST(event_time AS DATE) AS order_date,
           CAST(floor(epoch(arrived_at)) AS BIGINT) - (CAST(epoch(event_time) AS BIGINT) + 18000) AS lag
    FROM timed WHERE event_time IS NOT NULL
)
SELECT order_date,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE lag > 3600) AS BIGINT) AS late_1h,
       CAST(count(*) FILTER (WHERE lag > 86400) AS BIGINT) AS late_1d,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS negative,
       CAST(max(lag) AS BIGINT) AS max_lag_s
FROM lags GROUP BY order_date
