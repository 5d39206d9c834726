-- The first order of an account is its earliest, by id where times are equal.
WITH clean AS (
    SELECT id, trim(user_id) AS user_id, create_time, try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS placed,
           try_cast(trim(total_amount) AS DECIMAL(16, 2)) AS amount FROM order_info
    WHERE regexp_matches(id, '\S') AND regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) = 1
)
SELECT id, user_id, create_time,
       CASE WHEN regexp_matches(user_id, '\S') THEN CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1 THEN '1' ELSE '0' END END AS is_first
FROM clean
