-- For each download, every version stored by then, ordered.
WITH versions AS (
    SELECT cuid, version, _id, to_timestamp(('0x' || substr(hex(_id), 1, 8))::BIGINT) AS made
    FROM objects WHERE cuid IS NOT NULL
),
ranked AS (
    SELECT d._id, v._id AS version_id, v.version,
           row_number() OVER (PARTITION BY d._id ORDER BY v.version DESC NULLS LAST, v._id DESC) AS place
    FROM downloads d JOIN versions v ON v.cuid = d.learningObject.cuid AND v.made <= d.timestamp
),
latest AS (
    SELECT cuid, version FROM versions
    QUALIFY row_number() OVER (PARTITION BY cuid ORDER BY version DESC NULLS LAST, _id DESC) = 1
)
SELECT lower(hex(d._id)) AS _id, lower(hex(d.downloadedBy)) AS downloaded_by, d.learningObject.cuid AS cuid, d.timestamp,
       lower(hex(r.version_id)) AS version_id, r.version, l.version AS latest_version
FROM downloads d
LEFT JOIN ranked r ON r._id = d._id AND r.place = 1
LEFT JOIN latest l ON l.cuid = d.learningObject.cuid
