-- Detail-page path of each released index row; null when cuid or username is null.
SELECT cuid, author.username AS username, '/details/' || author.username || '/' || cuid AS path
FROM objects_index WHERE status = 'released'
