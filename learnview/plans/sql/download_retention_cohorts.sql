WITH active AS (
  SELECT DISTINCT downloadedBy AS u, date_trunc('month', "timestamp")::DATE AS m
  FROM downloads WHERE octet_length(downloadedBy) = 12 AND "timestamp" IS NOT NULL),
first AS (SELECT u, min(m) AS c FROM active GROUP BY u)
SELECT c AS cohort_month, date_diff('month', c, m)::INT AS months_since,
       (SELECT count(*) FROM first f WHERE f.c = first.c) AS cohort_users, count(*) AS active_users
FROM active JOIN first USING (u)
GROUP BY c, m
