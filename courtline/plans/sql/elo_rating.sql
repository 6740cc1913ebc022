-- Elo before and after each game, one date per recursion step within each league. A row's
-- opponent counts with its updated rating when the opponent's own row of that date comes first
-- (smaller team code); that update uses the pre-date rating of the opponent's own opponent.
WITH RECURSIVE g AS MATERIALIZED (
  SELECT league_id, game_date, team, opponent, coalesce(win::DOUBLE, 0.5) AS w,
         CASE WHEN is_home = 1 THEN 100.0 ELSE -100.0 END AS adv,
         dense_rank() OVER (PARTITION BY league_id ORDER BY game_date) AS step
  FROM games
), r(league_id, step, team, elo) AS (
  SELECT DISTINCT league_id, 1::BIGINT, team, 1500::DOUBLE FROM g
  UNION ALL
  SELECT me.league_id, me.step + 1, me.team,
    me.elo + coalesce(20 * (g.w - 1 / (1 + pow(10, (
      CASE WHEN g2.team IS NOT NULL AND g.opponent < g.team
        THEN coalesce(op.elo, 1500) + 20 * (g2.w - 1 / (1 + pow(10,
               ((CASE WHEN g2.opponent = me.team THEN me.elo ELSE coalesce(oo.elo, 1500) END)
                - coalesce(op.elo, 1500) - g2.adv) / 400)))
        ELSE coalesce(op.elo, 1500) END - me.elo - g.adv) / 400))), 0)
  FROM r me
  LEFT JOIN g ON g.league_id = me.league_id AND g.step = me.step AND g.team = me.team
  LEFT JOIN r op ON op.league_id = me.league_id AND op.step = me.step AND op.team = g.opponent
  LEFT JOIN g g2 ON g2.league_id = me.league_id AND g2.step = me.step AND g2.team = g.opponent
  LEFT JOIN r oo ON oo.league_id = me.league_id AND oo.step = me.step AND oo.team = g2.opponent
  WHERE me.step <= (SELECT max(step) FROM g x WHERE x.league_id = me.league_id)
)
SELECT g.league_id, g.team, g.game_date, r.elo,
  r.elo + 20 * (g.w - 1 / (1 + pow(10, (
      CASE WHEN g2.team IS NOT NULL AND g.opponent < g.team
        THEN coalesce(op.elo, 1500) + 20 * (g2.w - 1 / (1 + pow(10,
               ((CASE WHEN g2.opponent = g.team THEN r.elo ELSE coalesce(oo.elo, 1500) END)
                - coalesce(op.elo, 1500) - g2.adv) / 400)))
        ELSE coalesce(op.elo, 1500) END - r.elo - g.adv) / 400))) AS elo_post
FROM g JOIN r USING (league_id, step, team)
LEFT JOIN r op ON op.league_id = g.league_id AND op.step = g.step AND op.team = g.opponent
LEFT JOIN g g2 ON g2.league_id = g.league_id AND g2.step = g.step AND g2.team = g.opponent
LEFT JOIN r oo ON oo.league_id = g.league_id AND oo.step = g.step AND oo.team = g2.opponent
