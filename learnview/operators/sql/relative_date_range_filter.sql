-- Page views from 7daysAgo to yesterday with today = 2024-06-15, i.e. 2024-06-08 .. 2024-06-14.
SELECT ts, page_path, page_query FROM page_views
WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2024-06-08' AND DATE '2024-06-14'
