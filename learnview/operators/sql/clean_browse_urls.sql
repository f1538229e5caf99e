-- Visits per full URL kept when it has '?', no 'amp;' and no '_x_' right after '?' or '&'.
WITH u AS (SELECT CASE WHEN page_query IS NULL THEN page_path ELSE page_path || '?' || page_query END AS url FROM page_views)
SELECT url, count(*)::BIGINT AS visits FROM u
WHERE contains(url, '?') AND NOT contains(url, 'amp;') AND NOT regexp_matches(url, '[?&]_x_')
GROUP BY url
