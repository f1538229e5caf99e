-- Views per UTC day and page path over all rows.
SELECT CAST(timezone('UTC', ts) AS DATE) AS view_date, page_path, count(*)::BIGINT AS views
FROM page_views GROUP BY 1, 2
