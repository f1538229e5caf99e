-- Views per distinct page path over all rows.
SELECT page_path, count(*)::BIGINT AS views FROM page_views GROUP BY page_path
