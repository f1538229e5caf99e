-- Per 12-byte downloading user: downloads, distinct cuids, first and last timestamp.
SELECT lower(hex(downloadedBy)) AS downloaded_by, count(*)::BIGINT AS downloads,
       count(DISTINCT learningObject.cuid)::BIGINT AS objects,
       min("timestamp") AS first_download, max("timestamp") AS last_download
FROM downloads WHERE octet_length(downloadedBy) = 12 GROUP BY downloadedBy
