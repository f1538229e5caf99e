-- Resources per distinct listed organization element (null included), named.
WITH t AS (SELECT lower(hex(_id)) AS id, name, true AS hit FROM organizations),
e AS (SELECT DISTINCT r._id, u.e FROM card_resources r, unnest(r.organizations) AS u(e)),
c AS (SELECT e AS organization_id, count(*)::BIGINT AS resources FROM e GROUP BY e)
SELECT c.organization_id,
       CASE WHEN t.hit THEN t.name ELSE 'Unknown Organization (' || coalesce(c.organization_id, 'None') || ')' END AS organization_name,
       c.resources
FROM c LEFT JOIN t ON t.id = c.organization_id
