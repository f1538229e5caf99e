-- Released detail views per topic name; each cuid adds its views once per distinct name.
WITH rel AS (
  SELECT DISTINCT lower(author.username) AS a, lower(cuid) AS c FROM objects_index
  WHERE status = 'released' AND cuid IS NOT NULL AND author.username IS NOT NULL),
counts AS (SELECT page_path, count(*)::BIGINT AS views FROM page_views GROUP BY page_path),
kept AS (
  SELECT page_path, views FROM counts
  WHERE NOT contains(page_path, '/unauthorized')
    AND EXISTS (SELECT 1 FROM rel WHERE contains(lower(counts.page_path), '/details/' || rel.a || '/' || rel.c))),
v AS (SELECT string_split(page_path, '/')[4] AS lo_cuid, sum(views)::BIGINT AS views
      FROM kept WHERE string_split(page_path, '/')[4] IS NOT NULL GROUP BY 1),
t AS (SELECT lower(hex(_id)) AS id, name, true AS hit FROM topics),
names AS (
  SELECT o.cuid, CASE WHEN t.hit THEN t.name ELSE 'Unknown Topic (' || coalesce(u.e, 'None') || ')' END AS topic
  FROM objects_index o, unnest(o.topics) AS u(e) LEFT JOIN t ON t.id = u.e
  WHERE o.cuid IS NOT NULL
  UNION ALL
  SELECT o.cuid, 'No Topic' FROM objects_index o WHERE o.cuid IS NOT NULL AND len(o.topics) = 0),
ct AS (SELECT DISTINCT cuid, topic FROM names)
SELECT ct.topic, sum(v.views)::BIGINT AS views, count(DISTINCT v.lo_cuid)::BIGINT AS objects
FROM v JOIN ct ON ct.cuid = v.lo_cuid GROUP BY ct.topic
