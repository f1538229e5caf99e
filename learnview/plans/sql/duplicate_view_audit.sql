-- Page-view rows identical in every column that occur at least twice.
SELECT ts, page_path, page_query, count(*)::BIGINT AS copies FROM page_views
GROUP BY ts, page_path, page_query HAVING count(*) >= 2
