-- Views per page path without paths containing '/unauthorized' (case-sensitive).
SELECT page_path, count(*)::BIGINT AS views FROM page_views
GROUP BY page_path HAVING NOT contains(page_path, '/unauthorized')
