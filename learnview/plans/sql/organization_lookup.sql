-- Organization id (hex) to name.
SELECT lower(hex(_id)) AS id, name FROM organizations
