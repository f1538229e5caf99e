-- Per UTC day: all views, detail, browse and collection page views.
WITH forms AS (
  SELECT DISTINCT '/c/' || abvName AS page_path FROM collections WHERE abvName IS NOT NULL
  UNION
  SELECT DISTINCT '/collections/' || abvName FROM collections WHERE abvName IS NOT NULL),
v AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS view_date, page_path,
         CASE WHEN page_query IS NULL THEN page_path ELSE page_path || '?' || page_query END AS url
  FROM page_views)
SELECT view_date, count(*)::BIGINT AS views,
       count(*) FILTER (WHERE lower(string_split(page_path, '/')[2]) = 'details')::BIGINT AS detail_views,
       count(*) FILTER (WHERE contains(lower(url), 'browse') AND NOT contains(lower(url), 'localhost'))::BIGINT AS browse_views,
       count(*) FILTER (WHERE page_path IN (SELECT page_path FROM forms))::BIGINT AS collection_views
FROM v GROUP BY view_date
