-- Views per collection landing-page path form; one row per viewed form.
WITH forms AS (
  SELECT DISTINCT '/c/' || abvName AS page_path, abvName AS collection FROM collections WHERE abvName IS NOT NULL
  UNION
  SELECT DISTINCT '/collections/' || abvName, abvName FROM collections WHERE abvName IS NOT NULL)
SELECT f.collection, count(*)::BIGINT AS views
FROM page_views v JOIN forms f USING (page_path) GROUP BY v.page_path, f.collection
