"""Transform the schedule and landed pages into validated rows for the five stored tables."""
