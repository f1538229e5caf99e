-- Views of paths exactly equal to '/c/<abvName>' or '/collections/<abvName>'.
WITH forms AS (
  SELECT DISTINCT '/c/' || abvName AS page_path, abvName AS collection FROM collections WHERE abvName IS NOT NULL
  UNION
  SELECT DISTINCT '/collections/' || abvName, abvName FROM collections WHERE abvName IS NOT NULL),
counts AS (SELECT page_path, count(*)::BIGINT AS views FROM page_views GROUP BY page_path)
SELECT counts.page_path, forms.collection, counts.views FROM counts JOIN forms USING (page_path)
