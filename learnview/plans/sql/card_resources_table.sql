-- Registry resources with organization names and the creation time from the id.
WITH t AS (SELECT lower(hex(_id)) AS id, name, true AS hit FROM organizations),
e AS (SELECT r._id, u.e, u.pos FROM card_resources r, unnest(r.organizations) WITH ORDINALITY AS u(e, pos)),
m AS (SELECT e._id,
             list(CASE WHEN t.hit THEN t.name ELSE 'Unknown Organization (' || coalesce(e.e, 'None') || ')' END ORDER BY e.pos) AS names
      FROM e LEFT JOIN t ON t.id = e.e GROUP BY e._id)
SELECT lower(hex(r._id)) AS _id, r.name AS "Name", r.status AS "Status", r.url AS "URL", r.notes AS "Notes",
       CASE WHEN r.organizations IS NULL THEN NULL WHEN len(r.organizations) = 0 THEN []::VARCHAR[] ELSE m.names END AS "Organizations",
       r.category AS "Category",
       to_timestamp(('0x' || substr(hex(r._id), 1, 8))::UBIGINT) AS "Created"
FROM card_resources r LEFT JOIN m ON m._id = r._id
