-- Per non-null cuid: downloads, distinct 12-byte users, first and last timestamp.
SELECT learningObject.cuid AS cuid, count(*)::BIGINT AS downloads,
       count(DISTINCT CASE WHEN octet_length(downloadedBy) = 12 THEN downloadedBy END)::BIGINT AS downloaders,
       min("timestamp") AS first_download, max("timestamp") AS last_download
FROM downloads WHERE learningObject.cuid IS NOT NULL GROUP BY 1
