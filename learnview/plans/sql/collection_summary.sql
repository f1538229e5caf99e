-- Per named collection: released index rows filed under it and landing-page views.
SELECT lower(hex(c._id)) AS _id, c.abvName, c.name,
       (SELECT count(*) FROM objects_index o WHERE o.status = 'released' AND o.objectCollection = c.abvName)::BIGINT AS released_objects,
       (SELECT count(*) FROM page_views v WHERE v.page_path = '/c/' || c.abvName OR v.page_path = '/collections/' || c.abvName)::BIGINT AS views
FROM collections c WHERE c.abvName IS NOT NULL
