-- The 10,000 most viewed paths, views descending then path ascending, ranked from 1.
WITH counts AS (SELECT page_path, count(*)::BIGINT AS views FROM page_views GROUP BY page_path),
ranked AS (SELECT page_path, views, row_number() OVER (ORDER BY views DESC, page_path ASC)::INTEGER AS rank FROM counts)
SELECT page_path, views, rank FROM ranked WHERE rank <= 10000
