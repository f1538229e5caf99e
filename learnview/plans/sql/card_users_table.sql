-- Registry users with the organization named and the creation time from the id.
WITH t AS (SELECT lower(hex(_id)) AS id, name, true AS hit FROM organizations)
SELECT lower(hex(u._id)) AS _id, u.name AS "Name", u.email AS "Email",
       CASE WHEN u.organization IS NULL THEN NULL WHEN t.hit THEN t.name
            ELSE 'Unknown Organization (' || u.organization || ')' END AS "Organization",
       u.accessGroups AS "Access",
       to_timestamp(('0x' || substr(hex(u._id), 1, 8))::UBIGINT) AS "createdAt"
FROM card_users u LEFT JOIN t ON t.id = u.organization
