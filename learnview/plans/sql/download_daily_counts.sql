-- Per UTC day of downloads with a timestamp: rows, distinct 12-byte users, distinct cuids.
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS download_date, count(*)::BIGINT AS downloads,
       count(DISTINCT CASE WHEN octet_length(downloadedBy) = 12 THEN downloadedBy END)::BIGINT AS downloaders,
       count(DISTINCT learningObject.cuid)::BIGINT AS objects
FROM downloads WHERE "timestamp" IS NOT NULL GROUP BY 1
