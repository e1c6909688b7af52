WITH RECURSIVE c AS (SELECT DISTINCT song_id, artist_id FROM artist_song),
e AS (SELECT DISTINCT a.artist_id AS u, b.artist_id AS v FROM c a JOIN c b ON a.song_id = b.song_id),
reach(node, lab) AS (SELECT u, v FROM e UNION SELECT e.v, r.lab FROM reach r JOIN e ON e.u = r.node),
comp AS (SELECT node, min(lab) AS component_id FROM reach GROUP BY node)
SELECT node AS artist_id, component_id, CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size FROM comp
