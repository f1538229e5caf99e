-- Views per full URL (path, '?', query when the query is not null).
SELECT CASE WHEN page_query IS NULL THEN page_path ELSE page_path || '?' || page_query END AS url,
       count(*)::BIGINT AS views
FROM page_views GROUP BY 1
