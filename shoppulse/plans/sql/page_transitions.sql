WITH m AS (
  SELECT pgid, npgid, count(*) AS moves, count(DISTINCT mid) AS devices
  FROM app_actions WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY 1, 2
)
SELECT pgid, npgid, moves, devices, moves / sum(moves) OVER (PARTITION BY pgid) AS share FROM m
