-- Downloads per non-null cuid with the latest non-null timestamp.
SELECT learningObject.cuid AS cuid, count(*)::BIGINT AS downloads, max("timestamp") AS last_download
FROM downloads WHERE learningObject.cuid IS NOT NULL GROUP BY 1
