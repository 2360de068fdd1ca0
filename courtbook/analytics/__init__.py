"""Reports on teams, players and the league."""
