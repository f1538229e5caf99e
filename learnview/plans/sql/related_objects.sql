-- All pairs of objects per user, counted literally.
WITH held AS (
    SELECT DISTINCT downloadedBy AS u, learningObject.cuid AS cuid
    FROM downloads
    WHERE octet_length(downloadedBy) = 12 AND learningObject.cuid IS NOT NULL
),
users AS (SELECT cuid, count(*) AS n FROM held GROUP BY cuid),
pairs AS (
    SELECT a.cuid AS cuid, b.cuid AS related_cuid, count(*) AS users_both
    FROM held a JOIN held b ON a.u = b.u AND a.cuid <> b.cuid
    GROUP BY a.cuid, b.cuid
),
scored AS (
    SELECT p.*, users_both / (x.n + y.n - users_both) AS similarity
    FROM pairs p JOIN users x ON x.cuid = p.cuid JOIN users y ON y.cuid = p.related_cuid
)
SELECT cuid,
       row_number() OVER (PARTITION BY cuid ORDER BY similarity DESC, users_both DESC, related_cuid) AS rank,
       related_cuid, users_both, similarity
FROM scored
QUALIFY rank <= 10
