WITH v AS (
  SELECT msg_offset, create_time,
         coalesce(regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                  AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS valid
  FROM order_info
)
SELECT msg_offset, CASE WHEN valid THEN substr(create_time, 1, 10) END AS create_date,
       CASE WHEN valid THEN substr(create_time, 12, 2) END AS create_hour, valid
FROM v
