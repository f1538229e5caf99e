-- Tag ids of each index row replaced by names, with placeholders.
WITH t AS (SELECT lower(hex(_id)) AS id, name, true AS hit FROM tags),
e AS (SELECT o._id, u.e, u.pos FROM objects_index o, unnest(o.tags) WITH ORDINALITY AS u(e, pos)),
m AS (SELECT e._id,
             list(CASE WHEN t.hit THEN t.name ELSE 'Unknown Tag (' || coalesce(e.e, 'None') || ')' END ORDER BY e.pos) AS names
      FROM e LEFT JOIN t ON t.id = e.e GROUP BY e._id)
SELECT lower(hex(o._id)) AS _id,
       CASE WHEN o.tags IS NULL THEN NULL WHEN len(o.tags) = 0 THEN []::VARCHAR[] ELSE m.names END AS tag_names
FROM objects_index o LEFT JOIN m ON m._id = o._id
