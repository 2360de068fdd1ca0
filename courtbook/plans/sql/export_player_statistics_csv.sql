-- CSV cannot tell empty text from null.
-- uses: detailed_player_stats
SELECT COLUMNS(lambda name: name NOT SIMILAR TO '.*_(city|name)'), nullif(COLUMNS('.*_(city|name)'), '')
FROM detailed_player_stats
