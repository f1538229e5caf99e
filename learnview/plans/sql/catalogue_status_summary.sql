-- Index rows, distinct cuids and distinct authors per status as stored.
SELECT status, count(*)::BIGINT AS index_rows, count(DISTINCT cuid)::BIGINT AS cuids,
       count(DISTINCT author.username)::BIGINT AS authors
FROM objects_index GROUP BY status
