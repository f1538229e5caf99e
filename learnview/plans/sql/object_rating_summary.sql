-- Per rated source: counts, mean of scores 1..5, non-blank comments, and the owning cuid.
WITH s AS (
  SELECT source, count(*)::BIGINT AS n_ratings,
         count(*) FILTER (WHERE value BETWEEN 1 AND 5)::BIGINT AS n_valid,
         avg(value) FILTER (WHERE value BETWEEN 1 AND 5)::DOUBLE AS mean_value,
         count(*) FILTER (WHERE regexp_matches(comment, '[^\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]'))::BIGINT AS n_comments
  FROM ratings WHERE source IS NOT NULL GROUP BY source)
SELECT s.source, o.cuid, s.n_ratings, s.n_valid, s.mean_value, s.n_comments
FROM s LEFT JOIN objects o ON lower(hex(o._id)) = s.source
