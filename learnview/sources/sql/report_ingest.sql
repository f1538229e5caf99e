-- One row per element of a valid body's top-level rows array, with its first dimension and metric.
WITH v AS (SELECT response_id, report, body FROM report_responses WHERE json_valid(body)),
r AS (SELECT response_id, report, json_extract(body, '$.rows') AS rows FROM v
      WHERE json_type(json_extract(body, '$.rows')) = 'ARRAY'),
e AS (SELECT response_id, report, rows, unnest(range(json_array_length(rows)::BIGINT)) AS i FROM r),
x AS (SELECT response_id, report, i::INTEGER AS row_index,
             json_extract_string(rows, '$[' || i || '].dimensionValues[0].value') AS dimension_value,
             json_extract_string(rows, '$[' || i || '].metricValues[0].value') AS m FROM e)
SELECT response_id, report, row_index, dimension_value,
       CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN TRY_CAST(m AS BIGINT) END AS views
FROM x
