-- Valid page views (timestamp present, path starting with '/') with UTC date and full URL.
SELECT ts, page_path, page_query, CAST(timezone('UTC', ts) AS DATE) AS view_date,
       CASE WHEN page_query IS NULL THEN page_path ELSE page_path || '?' || page_query END AS url
FROM page_views WHERE ts IS NOT NULL AND starts_with(page_path, '/')
