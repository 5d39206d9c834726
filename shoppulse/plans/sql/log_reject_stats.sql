WITH lines AS (
  SELECT line_id, body, epoch_us(recv_ts) // 1000 AS recv_ms, strftime(recv_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS day,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_valid
  FROM log_lines
), valid AS (
  SELECT *, CASE WHEN json_type(body, '$.type') = 'VARCHAR' AND json_extract_string(body, '$.type') = 'startup'
                 THEN 'startup' ELSE 'event' END AS topic
  FROM lines WHERE is_valid
)
SELECT l.day, count(*) AS lines, count(*) FILTER (WHERE NOT l.is_valid) AS rejected,
       count(*) FILTER (WHERE v.topic = 'startup') AS startup, count(*) FILTER (WHERE v.topic = 'event') AS event
FROM lines l LEFT JOIN valid v USING (line_id)
GROUP BY 1
