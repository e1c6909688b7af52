WITH p AS (SELECT song_id FROM dailysongs WHERE song_id IS NOT NULL),
c AS (SELECT song_id, count(*) AS n FROM p GROUP BY song_id)
SELECT song_id, n / (SELECT count(*) FROM p) AS share FROM c WHERE n / (SELECT count(*) FROM p) > 0.01
