-- Per saved detail response: released views per cuid joined to every stored version.
WITH v AS (SELECT response_id, body FROM report_responses WHERE report = 'detail' AND json_valid(body)),
r AS (SELECT response_id, json_extract(body, '$.rows') AS rows FROM v
      WHERE json_type(json_extract(body, '$.rows')) = 'ARRAY'),
e AS (SELECT response_id, rows, unnest(range(json_array_length(rows)::BIGINT)) AS i FROM r),
x AS (SELECT response_id,
             json_extract_string(rows, '$[' || i || '].dimensionValues[0].value') AS page_path,
             TRY_CAST(json_extract_string(rows, '$[' || i || '].metricValues[0].value') AS BIGINT) AS views,
             json_extract_string(rows, '$[' || i || '].metricValues[0].value') AS m FROM e),
rel AS (
  SELECT DISTINCT lower(author.username) AS a, lower(cuid) AS c FROM objects_index
  WHERE status = 'released' AND cuid IS NOT NULL AND author.username IS NOT NULL),
kept AS (
  SELECT response_id, page_path, views FROM x
  WHERE regexp_full_match(m, '[+-]?[0-9]+') AND views IS NOT NULL
    AND NOT contains(page_path, '/unauthorized')
    AND EXISTS (SELECT 1 FROM rel WHERE contains(lower(x.page_path), '/details/' || rel.a || '/' || rel.c))),
vc AS (SELECT response_id, string_split(page_path, '/')[4] AS lo_cuid, sum(views)::BIGINT AS views
       FROM kept WHERE string_split(page_path, '/')[4] IS NOT NULL GROUP BY 1, 2),
tp AS (SELECT lower(hex(_id)) AS id, name, true AS hit FROM topics),
tg AS (SELECT lower(hex(_id)) AS id, name, true AS hit FROM tags),
et AS (SELECT o._id, u.e, u.pos FROM objects o, unnest(o.topics) WITH ORDINALITY AS u(e, pos)),
mt AS (SELECT et._id, list(CASE WHEN tp.hit THEN tp.name ELSE 'Unknown Topic (' || coalesce(et.e, 'None') || ')' END ORDER BY et.pos) AS names
       FROM et LEFT JOIN tp ON tp.id = et.e GROUP BY et._id),
eg AS (SELECT o._id, u.e, u.pos FROM objects o, unnest(o.tags) WITH ORDINALITY AS u(e, pos)),
mg AS (SELECT eg._id, list(CASE WHEN tg.hit THEN tg.name ELSE 'Unknown Tag (' || coalesce(eg.e, 'None') || ')' END ORDER BY eg.pos) AS names
       FROM eg LEFT JOIN tg ON tg.id = eg.e GROUP BY eg._id)
SELECT vc.response_id, vc.lo_cuid, vc.views, lower(hex(o._id)) AS _id, o.version, o.name, o.status, o.date, o.length,
       o.levels, o.description,
       CASE WHEN o.topics IS NULL THEN NULL WHEN len(o.topics) = 0 THEN ['No Topic'] ELSE mt.names END AS topics,
       CASE WHEN o.tags IS NULL THEN NULL WHEN len(o.tags) = 0 THEN []::VARCHAR[] ELSE mg.names END AS tags
FROM vc JOIN objects o ON o.cuid = vc.lo_cuid LEFT JOIN mt ON mt._id = o._id LEFT JOIN mg ON mg._id = o._id
