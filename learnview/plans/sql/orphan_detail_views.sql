-- Views of detail pages whose piece-3 cuid matches no stored learning object.
WITH d AS (
  SELECT string_split(page_path, '/')[4] AS lo_cuid FROM page_views
  WHERE string_split(page_path, '/')[2] = 'details' AND NOT contains(page_path, '/unauthorized'))
SELECT lo_cuid, count(*)::BIGINT AS views FROM d
WHERE lo_cuid IS NOT NULL AND lo_cuid <> '' AND lo_cuid NOT IN (SELECT cuid FROM objects WHERE cuid IS NOT NULL)
GROUP BY lo_cuid
