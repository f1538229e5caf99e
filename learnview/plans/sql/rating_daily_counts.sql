-- Ratings per UTC day: rows, valid scores, mean valid score and distinct raters.
SELECT CAST(timezone('UTC', date) AS DATE) AS rating_date, count(*)::BIGINT AS ratings,
       count(*) FILTER (WHERE value BETWEEN 1 AND 5)::BIGINT AS valid_ratings,
       avg(value) FILTER (WHERE value BETWEEN 1 AND 5)::DOUBLE AS mean_value,
       count(DISTINCT "user")::BIGINT AS raters
FROM ratings WHERE date IS NOT NULL GROUP BY 1
