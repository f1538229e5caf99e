-- Row counts of the required sources and whether each is empty.
WITH c AS (
  SELECT 'objects_index' AS source, count(*)::BIGINT AS n_rows FROM objects_index
  UNION ALL SELECT 'downloads', count(*) FROM downloads
  UNION ALL SELECT 'topics', count(*) FROM topics
  UNION ALL SELECT 'tags', count(*) FROM tags
  UNION ALL SELECT 'ratings', count(*) FROM ratings
  UNION ALL SELECT 'organizations', count(*) FROM organizations
  UNION ALL SELECT 'collections', count(*) FROM collections
  UNION ALL SELECT 'card_users', count(*) FROM card_users)
SELECT source, n_rows, n_rows = 0 AS is_empty FROM c
