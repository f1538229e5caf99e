-- Saved collection-report rows on a landing page, one output row per kept response row.
WITH v AS (SELECT response_id, body FROM report_responses WHERE report = 'collection' AND json_valid(body)),
r AS (SELECT response_id, json_extract(body, '$.rows') AS rows FROM v
      WHERE json_type(json_extract(body, '$.rows')) = 'ARRAY'),
e AS (SELECT response_id, rows, unnest(range(json_array_length(rows)::BIGINT)) AS i FROM r),
x AS (SELECT response_id,
             json_extract_string(rows, '$[' || i || '].dimensionValues[0].value') AS page_path,
             json_extract_string(rows, '$[' || i || '].metricValues[0].value') AS m FROM e),
forms AS (
  SELECT DISTINCT '/c/' || abvName AS page_path, abvName AS collection FROM collections WHERE abvName IS NOT NULL
  UNION
  SELECT DISTINCT '/collections/' || abvName, abvName FROM collections WHERE abvName IS NOT NULL)
SELECT x.response_id, f.collection,
       CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN TRY_CAST(m AS BIGINT) END AS views
FROM x JOIN forms f USING (page_path)
WHERE regexp_full_match(m, '[+-]?[0-9]+') AND TRY_CAST(m AS BIGINT) IS NOT NULL
