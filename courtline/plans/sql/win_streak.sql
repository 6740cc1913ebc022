-- Signed length of the run of equal results before each game.
WITH g AS (
  SELECT league_id, team, game_date, coalesce(win = 1, false) AS won FROM games
), r AS (
  SELECT *, CASE WHEN lag(won) OVER (PARTITION BY league_id, team ORDER BY game_date) IS DISTINCT FROM won
                 THEN 1 ELSE 0 END AS chg FROM g
), s AS (
  SELECT *, sum(chg) OVER (PARTITION BY league_id, team ORDER BY game_date ROWS UNBOUNDED PRECEDING) AS run_id FROM r
), l AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, team, run_id ORDER BY game_date) AS len FROM s
)
SELECT league_id, team, game_date,
  coalesce(lag(CASE WHEN won THEN len ELSE -len END) OVER (PARTITION BY league_id, team ORDER BY game_date), 0)::INT AS streak
FROM l
