SELECT lower(hex(_id)) AS _id, extension FROM files
