-- Downloads flattened; downloadedBy as hex only when exactly 12 bytes.
SELECT "timestamp" AS "Timestamp", learningObject.cuid AS cuid,
       CASE WHEN octet_length(downloadedBy) = 12 THEN lower(hex(downloadedBy)) END AS downloadedBy
FROM downloads
