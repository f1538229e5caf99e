-- Page views whose UTC date lies in 2024-02-01 .. 2024-02-29.
SELECT ts, page_path, page_query FROM page_views
WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
