WITH RECURSIVE e AS (SELECT DISTINCT artist_id AS src, favorit_artist AS dst FROM artists WHERE favorit_artist IS NOT NULL),
reach(a, b) AS (SELECT src, dst FROM e UNION SELECT r.a, e.dst FROM reach r JOIN e ON e.src = r.b),
cyc AS (SELECT a AS node FROM reach WHERE a = b),
scc AS (SELECT c.node, least(c.node, coalesce(min(r1.b), c.node)) AS component_id
        FROM cyc c LEFT JOIN reach r1 ON r1.a = c.node
             AND EXISTS (SELECT 1 FROM reach r2 WHERE r2.a = r1.b AND r2.b = c.node)
        GROUP BY c.node)
SELECT node AS artist_id, component_id, CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size FROM scc
