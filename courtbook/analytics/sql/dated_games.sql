-- The games that have a date. A season starts on 1 July.
SELECT *, (year(game_date) - if(month(game_date) < 7, 1, 0))::INTEGER AS season FROM games WHERE game_date IS NOT NULL
