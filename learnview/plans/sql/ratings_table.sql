-- Ratings with renamed columns, values unchanged.
SELECT value AS "Value", comment AS "Comment", "user" AS "User", source AS "Source", date AS "Date" FROM ratings
