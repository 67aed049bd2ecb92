SELECT file_name, arrived_at AT TIME ZONE 'UTC' AS arrived_at,
       CAST(octet_length(encode(body)) AS BIGINT) AS bytes,
       CAST(len(list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^ \t\n\x0B\f\r]'))) AS INTEGER) AS lines
FROM order_files
