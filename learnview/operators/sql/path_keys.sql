-- Piece 3 and the last piece of each distinct page path split on '/'.
SELECT page_path,
       string_split(page_path, '/')[4] AS cuid_segment,
       string_split(page_path, '/')[-1] AS last_segment
FROM (SELECT DISTINCT page_path FROM page_views)
