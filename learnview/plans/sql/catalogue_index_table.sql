-- The index with topic and tag names and objectCollection renamed collection.
WITH tp AS (SELECT lower(hex(_id)) AS id, name, true AS hit FROM topics),
tg AS (SELECT lower(hex(_id)) AS id, name, true AS hit FROM tags),
et AS (SELECT o._id, u.e, u.pos FROM objects_index o, unnest(o.topics) WITH ORDINALITY AS u(e, pos)),
mt AS (SELECT et._id, list(CASE WHEN tp.hit THEN tp.name ELSE 'Unknown Topic (' || coalesce(et.e, 'None') || ')' END ORDER BY et.pos) AS names
       FROM et LEFT JOIN tp ON tp.id = et.e GROUP BY et._id),
eg AS (SELECT o._id, u.e, u.pos FROM objects_index o, unnest(o.tags) WITH ORDINALITY AS u(e, pos)),
mg AS (SELECT eg._id, list(CASE WHEN tg.hit THEN tg.name ELSE 'Unknown Tag (' || coalesce(eg.e, 'None') || ')' END ORDER BY eg.pos) AS names
       FROM eg LEFT JOIN tg ON tg.id = eg.e GROUP BY eg._id)
SELECT lower(hex(o._id)) AS _id, o.cuid, o.status, o.author,
       CASE WHEN o.topics IS NULL THEN NULL WHEN len(o.topics) = 0 THEN ['No Topic'] ELSE mt.names END AS topics,
       CASE WHEN o.tags IS NULL THEN NULL WHEN len(o.tags) = 0 THEN []::VARCHAR[] ELSE mg.names END AS tags,
       o.objectCollection AS collection
FROM objects_index o LEFT JOIN mt ON mt._id = o._id LEFT JOIN mg ON mg._id = o._id
