-- CSV cannot tell empty text from null.
-- uses: detailed_games
SELECT COLUMNS(lambda name: name NOT SIMILAR TO '.*_(city|name|type|round)'),
    nullif(COLUMNS('.*_(city|name|type|round)'), '')
FROM detailed_games
