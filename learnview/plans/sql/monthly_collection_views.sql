-- Collection landing-page views per UTC month and collection, both forms added.
WITH forms AS (
  SELECT DISTINCT '/c/' || abvName AS page_path, abvName AS collection FROM collections WHERE abvName IS NOT NULL
  UNION
  SELECT DISTINCT '/collections/' || abvName, abvName FROM collections WHERE abvName IS NOT NULL)
SELECT date_trunc('month', CAST(timezone('UTC', v.ts) AS DATE))::DATE AS month, f.collection, count(*)::BIGINT AS views
FROM page_views v JOIN forms f USING (page_path)
GROUP BY 1, 2
