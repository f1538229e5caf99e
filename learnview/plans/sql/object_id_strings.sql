-- Download ids and user references as hex (null unless exactly 12 bytes).
SELECT CASE WHEN octet_length(_id) = 12 THEN lower(hex(_id)) END AS _id,
       CASE WHEN octet_length(downloadedBy) = 12 THEN lower(hex(downloadedBy)) END AS downloadedBy
FROM downloads
