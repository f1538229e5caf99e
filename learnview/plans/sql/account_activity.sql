SELECT lower(hex(u._id)) AS _id, u.username, u.name,
       (SELECT count(DISTINCT cuid) FROM objects_index o WHERE o.status = 'released' AND o.author.username = u.username) AS released_objects,
       (SELECT count(*) FROM downloads d WHERE d.downloadedBy = u._id) AS downloads,
       (SELECT count(*) FROM ratings r WHERE lower(r."user") = lower(hex(u._id))) AS ratings,
       least((SELECT min("timestamp") FROM downloads d WHERE d.downloadedBy = u._id),
             (SELECT min("date") FROM ratings r WHERE lower(r."user") = lower(hex(u._id)))) AS first_activity,
       greatest((SELECT max("timestamp") FROM downloads d WHERE d.downloadedBy = u._id),
                (SELECT max("date") FROM ratings r WHERE lower(r."user") = lower(hex(u._id)))) AS last_activity
FROM users u
