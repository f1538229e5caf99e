-- The organization of each registry user named, with a placeholder for unknown ids.
WITH t AS (SELECT lower(hex(_id)) AS id, name, true AS hit FROM organizations)
SELECT lower(hex(u._id)) AS _id, u.organization,
       CASE WHEN u.organization IS NULL THEN NULL WHEN t.hit THEN t.name
            ELSE 'Unknown Organization (' || u.organization || ')' END AS organization_name
FROM card_users u LEFT JOIN t ON t.id = u.organization
