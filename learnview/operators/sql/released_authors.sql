-- cuid and author username of index rows whose status is exactly 'released'.
SELECT cuid, author.username AS username FROM objects_index WHERE status = 'released'
