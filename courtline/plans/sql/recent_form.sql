-- Win share over the team's previous five games (at least two).
SELECT league_id, team, game_date,
  CASE WHEN count(win) OVER w >= 2 THEN avg(win) OVER w END AS form
FROM games
WINDOW w AS (PARTITION BY league_id, team ORDER BY game_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
