SELECT CAST(artist_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'artist_name' AS column_name, 'not_null' AS rule FROM artists WHERE artist_name IS NULL
UNION ALL
SELECT CAST(artist_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'artist_name' AS column_name, 'type_fit' AS rule FROM artists WHERE (length(rtrim(upper(replace(artist_name, 'ß', 'SS')), ' ')) > 50)
UNION ALL
SELECT CAST(artist_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'country' AS column_name, 'type_fit' AS rule FROM artists WHERE (length(rtrim(country, ' ')) > 50)
UNION ALL
SELECT CAST(artist_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'is_band' AS column_name, 'type_fit' AS rule FROM artists WHERE is_band NOT IN (0, 1)
UNION ALL
SELECT CAST(artist_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'artist_id' AS column_name, 'primary_key' AS rule FROM artists WHERE artist_id IN (SELECT artist_id FROM artists GROUP BY artist_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(artist_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'artist_name' AS column_name, 'unique' AS rule FROM artists WHERE strip_accents(lower(nfc_normalize(upper(replace(artist_name, 'ß', 'SS'))))) IN (SELECT strip_accents(lower(nfc_normalize(upper(replace(artist_name, 'ß', 'SS'))))) FROM artists WHERE artist_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT CAST(artist_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'favorit_artist' AS column_name, 'foreign_key' AS rule FROM artists WHERE favorit_artist IS NOT NULL AND favorit_artist NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL)
