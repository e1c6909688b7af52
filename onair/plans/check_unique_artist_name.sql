WITH n AS (SELECT artist_id, artist_name, strip_accents(lower(nfc_normalize(upper(replace(artist_name, 'ß', 'SS'))))) AS k FROM artists WHERE artist_name IS NOT NULL),
g AS (SELECT k, count(*) AS clash_size FROM n GROUP BY k HAVING count(*) > 1)
SELECT n.artist_id, n.artist_name, CAST(g.clash_size AS BIGINT) AS clash_size FROM n JOIN g ON n.k = g.k
