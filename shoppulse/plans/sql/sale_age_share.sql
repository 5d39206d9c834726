WITH valid AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) AS rn
  FROM order_info
  WHERE id IS NOT NULL AND trim(id) <> ''
    AND regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), clean AS (
  SELECT TRY_CAST(id AS BIGINT) AS order_key, TRY_CAST(user_id AS BIGINT) AS user_key,
         substr(create_time, 1, 10) AS dt, CAST(substr(create_time, 1, 10) AS DATE) AS d
  FROM valid WHERE rn = 1
), details AS (
  SELECT l.id AS order_detail_id, l.order_id, u.id AS user_id, l.sku_id, u.gender AS user_gender,
         CAST(year(c.d) - year(u.birthday)
              - CASE WHEN month(c.d) < month(u.birthday)
                       OR (month(c.d) = month(u.birthday) AND day(c.d) < day(u.birthday)) THEN 1 ELSE 0 END
              AS INTEGER) AS user_age,
         u.user_level, l.order_price AS sku_price, s.sku_name, s.tm_id AS sku_tm_id, c.dt,
         list_filter(string_split_regex(lower(s.sku_name), ' +'), lambda x: x <> '') AS toks
  FROM order_detail l
  JOIN clean c ON l.order_id = c.order_key
  JOIN user_info u ON u.id = c.user_key
  JOIN sku_info s ON s.id = l.sku_id
), banded AS (
  SELECT *, CASE WHEN user_age < 20 THEN 'under 20' WHEN user_age <= 30 THEN '20-30'
                 WHEN user_age > 30 THEN 'over 30' END AS band
  FROM details
)
, m AS (SELECT * FROM banded WHERE dt = '2025-03-02' AND user_age IS NOT NULL)
SELECT band, count(*) AS matches, count(*) / sum(count(*)) OVER () AS share FROM m GROUP BY band
