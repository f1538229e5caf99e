-- Downloads, distinct 12-byte downloaders and distinct objects per released author.
WITH authors AS (
  SELECT DISTINCT cuid, author.username AS username FROM objects_index
  WHERE status = 'released' AND cuid IS NOT NULL AND author.username IS NOT NULL)
SELECT a.username, count(*)::BIGINT AS downloads,
       count(DISTINCT CASE WHEN octet_length(d.downloadedBy) = 12 THEN d.downloadedBy END)::BIGINT AS downloaders,
       count(DISTINCT d.learningObject.cuid)::BIGINT AS objects
FROM downloads d JOIN authors a ON a.cuid = d.learningObject.cuid
GROUP BY a.username
