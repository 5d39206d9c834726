-- Accounts per day that viewed an item, then filled the cart, then ordered.
WITH clean AS (
    SELECT DISTINCT create_time[1:10] AS day, trim(user_id) AS uid FROM (
        SELECT * FROM order_info WHERE regexp_matches(id, '\S') AND regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) = 1)
), actions AS (
    SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS day, uid, evid, ts FROM app_actions
), viewed AS (
    SELECT day, uid, min(ts) AS first_view FROM actions WHERE evid = 'clickItem' AND uid IS NOT NULL GROUP BY ALL
), carted AS (
    SELECT DISTINCT day, uid FROM viewed v JOIN actions a USING (day, uid) WHERE evid = 'addCart' AND ts >= first_view
)
SELECT day, count(DISTINCT uid) AS active,
       (SELECT count(*) FROM viewed v WHERE v.day = a.day) AS viewed,
       (SELECT count(*) FROM carted c WHERE c.day = a.day) AS carted,
       (SELECT count(*) FROM carted c JOIN clean o USING (day, uid) WHERE c.day = a.day) AS ordered
FROM actions a GROUP BY day
