-- Days since the team's previous game (3 for the first) and the back-to-back flag.
SELECT league_id, team, game_date, rest_days, CASE WHEN rest_days <= 1 THEN 1 ELSE 0 END AS is_b2b FROM (
  SELECT league_id, team, game_date,
    coalesce(date_diff('day', lag(game_date) OVER (PARTITION BY league_id, team ORDER BY game_date), game_date), 3)::INT AS rest_days
  FROM games)
