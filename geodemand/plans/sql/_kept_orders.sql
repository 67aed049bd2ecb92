-- Shared prefix: kept orders (first arrival, then smallest file name, per id)
-- with the strictly parsed order time.
WITH kept AS (
    SELECT *
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, file_name) = 1
),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(date, '%d/%m/%Y %H:%M:%S') END AS event_time
    FROM kept
)
