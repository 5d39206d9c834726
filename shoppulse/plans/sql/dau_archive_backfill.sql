WITH lines AS (
  SELECT line_id, body, epoch_us(recv_ts) // 1000 AS recv_ms, strftime(recv_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS day,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_valid
  FROM log_lines
), valid AS (
  SELECT *, CASE WHEN json_type(body, '$.type') = 'VARCHAR' AND json_extract_string(body, '$.type') = 'startup'
                 THEN 'startup' ELSE 'event' END AS topic
  FROM lines WHERE is_valid
)
, starts AS (
  SELECT line_id, json_extract_string(body, '$.mid') AS mid, json_extract_string(body, '$.uid') AS uid,
       json_extract_string(body, '$.os') AS os, json_extract_string(body, '$.appid') AS appid,
       json_extract_string(body, '$.area') AS area, json_extract_string(body, '$.ch') AS ch,
       json_extract_string(body, '$.type') AS log_type, json_extract_string(body, '$.vs') AS vs, recv_ms AS ts, day AS log_date,
         strftime(epoch_ms(recv_ms), '%H') AS log_hour
  FROM valid WHERE topic = 'startup'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, line_id) AS rn
  FROM starts WHERE mid IS NOT NULL
)
SELECT log_date, log_hour, mid, uid, os, appid, area, ch, log_type, vs, ts FROM ranked WHERE rn = 1
