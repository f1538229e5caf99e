SELECT lower(hex(_id)) AS _id, username, name FROM users
