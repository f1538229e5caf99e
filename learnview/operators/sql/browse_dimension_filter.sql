-- Page views whose full URL contains 'browse' and not 'localhost', ignoring case.
WITH u AS (SELECT ts, page_path, page_query,
                  CASE WHEN page_query IS NULL THEN page_path ELSE page_path || '?' || page_query END AS url
           FROM page_views)
SELECT ts, page_path, page_query, url FROM u
WHERE contains(lower(url), 'browse') AND NOT contains(lower(url), 'localhost')
