-- Collections with _id as lowercase hex.
SELECT lower(hex(_id)) AS _id, abvName, name, description FROM collections
