WITH e AS (SELECT DISTINCT ON (feed_id) * FROM change_feed WHERE entry_type = 'ROWDATA')
SELECT strftime(exec_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, db_name, table_name, event_type,
       count(*) AS entries, CAST(sum(coalesce(len(row_data), 0)) AS BIGINT) AS changed_rows
FROM e GROUP BY 1, 2, 3, 4
