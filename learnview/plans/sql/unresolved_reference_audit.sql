-- References to topics, tags and organizations that match no hex _id, with their counts.
WITH refs AS (
  SELECT 'objects_index' AS source_table, 'topics' AS source_column, 'topics' AS target, unnest(topics) AS ref_id FROM objects_index
  UNION ALL SELECT 'objects_index', 'tags', 'tags', unnest(tags) FROM objects_index
  UNION ALL SELECT 'objects', 'topics', 'topics', unnest(topics) FROM objects
  UNION ALL SELECT 'objects', 'tags', 'tags', unnest(tags) FROM objects
  UNION ALL SELECT 'card_users', 'organization', 'organizations', organization FROM card_users WHERE organization IS NOT NULL
  UNION ALL SELECT 'card_resources', 'organizations', 'organizations', unnest(organizations) FROM card_resources),
targets AS (
  SELECT 'topics' AS target, lower(hex(_id)) AS id FROM topics
  UNION ALL SELECT 'tags', lower(hex(_id)) FROM tags
  UNION ALL SELECT 'organizations', lower(hex(_id)) FROM organizations)
SELECT source_table, source_column, ref_id, count(*)::BIGINT AS occurrences
FROM refs r
WHERE NOT EXISTS (SELECT 1 FROM targets t WHERE t.target = r.target AND t.id = r.ref_id)
GROUP BY source_table, source_column, ref_id
