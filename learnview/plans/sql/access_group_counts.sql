-- Users per access group; each distinct non-null group of a user counts once.
SELECT g AS access_group, count(*)::BIGINT AS users
FROM (SELECT DISTINCT _id, unnest(accessGroups) AS g FROM card_users) WHERE g IS NOT NULL GROUP BY g
