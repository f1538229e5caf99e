-- Every learning object on every day, compared with the same weekday of the eight weeks before.
WITH daily AS (
-- Released detail-page views per UTC day and cuid (literal containment test).
WITH rel AS (
  SELECT DISTINCT lower(author.username) AS a, lower(cuid) AS c FROM objects_index
  WHERE status = 'released' AND cuid IS NOT NULL AND author.username IS NOT NULL),
paths AS (SELECT DISTINCT page_path FROM page_views),
admitted AS (
  SELECT page_path FROM paths
  WHERE NOT contains(page_path, '/unauthorized')
    AND EXISTS (SELECT 1 FROM rel WHERE contains(lower(paths.page_path), '/details/' || rel.a || '/' || rel.c)))
SELECT CAST(timezone('UTC', v.ts) AS DATE) AS view_date, string_split(v.page_path, '/')[4] AS lo_cuid,
       count(*)::BIGINT AS views
FROM page_views v JOIN admitted USING (page_path)
WHERE string_split(v.page_path, '/')[4] IS NOT NULL
GROUP BY 1, 2
),
span AS (
    SELECT min((ts AT TIME ZONE 'UTC')::DATE) AS first_day, max((ts AT TIME ZONE 'UTC')::DATE) AS last_day FROM page_views
),
days AS (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS view_date FROM span),
filled AS (
    SELECT o.lo_cuid, days.view_date, coalesce(daily.views, 0) AS views
    FROM (SELECT DISTINCT lo_cuid FROM daily) o CROSS JOIN days
    LEFT JOIN daily ON daily.lo_cuid = o.lo_cuid AND daily.view_date = days.view_date
),
series AS (
    SELECT *, [lag(views, 7) OVER w, lag(views, 14) OVER w, lag(views, 21) OVER w, lag(views, 28) OVER w,
               lag(views, 35) OVER w, lag(views, 42) OVER w, lag(views, 49) OVER w, lag(views, 56) OVER w] AS seen
    FROM filled WINDOW w AS (PARTITION BY lo_cuid ORDER BY view_date)
),
usual AS (
    SELECT *, list_aggregate(seen, 'median') AS expected FROM series, span WHERE view_date >= first_day + 56
),
judged AS (SELECT *, list_aggregate([abs(v - expected) FOR v IN seen], 'median') AS spread FROM usual)
SELECT view_date, lo_cuid, views, expected, spread FROM judged WHERE abs(views - expected) > 5 * greatest(spread, 1)
