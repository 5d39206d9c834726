WITH lines AS (
  SELECT line_id, body, epoch_us(recv_ts) // 1000 AS recv_ms, strftime(recv_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS day,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_valid
  FROM log_lines
), valid AS (
  SELECT *, CASE WHEN json_type(body, '$.type') = 'VARCHAR' AND json_extract_string(body, '$.type') = 'startup'
                 THEN 'startup' ELSE 'event' END AS topic
  FROM lines WHERE is_valid
)
, c AS (
  SELECT day, recv_ms,
         CASE WHEN json_type(body, '$.ts') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(body, '$.ts') AS DECIMAL(38,6)) END AS client
  FROM valid
)
SELECT day, count(*) AS valid, count(*) FILTER (WHERE client IS NULL) AS no_client_ts,
       count(*) FILTER (WHERE abs(client - recv_ms) > 300000) AS skewed,
       CAST(max(abs(client - recv_ms)) AS BIGINT) AS max_skew_ms
FROM c GROUP BY 1
