-- Users per organization id as stored, with the organization named.
WITH t AS (SELECT lower(hex(_id)) AS id, name, true AS hit FROM organizations),
c AS (SELECT organization, count(*)::BIGINT AS users FROM card_users GROUP BY organization)
SELECT c.organization AS organization_id,
       CASE WHEN c.organization IS NULL THEN NULL WHEN t.hit THEN t.name
            ELSE 'Unknown Organization (' || c.organization || ')' END AS organization_name,
       c.users
FROM c LEFT JOIN t ON t.id = c.organization
