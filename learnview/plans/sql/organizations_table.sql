-- Organization names and types.
SELECT name AS "Name", type AS "Type" FROM organizations
