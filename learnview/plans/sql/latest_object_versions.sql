-- The newest stored version per non-null cuid: greatest version (null lowest), then greatest _id bytes.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cuid ORDER BY version DESC NULLS LAST, _id DESC) AS rn
  FROM objects WHERE cuid IS NOT NULL)
SELECT lower(hex(_id)) AS _id, cuid, version, name, status, date, length, levels, description, topics, tags
FROM ranked WHERE rn = 1
