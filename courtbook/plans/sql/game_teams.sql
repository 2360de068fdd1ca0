SELECT game_id, game_date, home_team_id, away_team_id, home_score, away_score, winner,
    host.team_city AS home_team_city, host.team_name AS home_team_name,
    guest.team_city AS away_team_city, guest.team_name AS away_team_name
FROM games
JOIN team_histories AS host
    ON host.team_id = home_team_id AND year(game_date) BETWEEN host.year_founded AND host.year_active_till
JOIN team_histories AS guest
    ON guest.team_id = away_team_id AND year(game_date) BETWEEN guest.year_founded AND guest.year_active_till
