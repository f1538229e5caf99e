SELECT s.collection, o.status, count(DISTINCT s.learningObjectId) AS objects, count(*) AS submissions,
       min(s."timestamp") AS first_submitted, max(s."timestamp") AS last_submitted
FROM submissions s LEFT JOIN objects o ON lower(hex(o._id)) = s.learningObjectId
WHERE s.learningObjectId IS NOT NULL
GROUP BY ALL
