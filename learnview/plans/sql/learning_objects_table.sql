-- Every stored version with _id as lowercase hex.
SELECT lower(hex(_id)) AS _id, cuid, version, name, status, date, length, levels, description, topics, tags FROM objects
