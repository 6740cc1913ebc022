-- The stored current-season log after applying the batch fetched since the cutoff:
-- stored rows unchanged plus the earliest fetch of each new team-game dated after its league's stored mark.
WITH stored AS (
  SELECT * FROM api_gamelogs WHERE fetched_at < TIMESTAMP '2026-01-15 00:00:00'
), batch AS (
  SELECT *,
    coalesce(try_strptime(GAME_DATE, '%Y-%m-%d'), try_strptime(GAME_DATE, '%b %d, %Y'),
             try_strptime(GAME_DATE, '%m/%d/%Y %H:%M:%S'))::DATE AS gd
  FROM api_gamelogs WHERE fetched_at >= TIMESTAMP '2026-01-15 00:00:00'
), mark AS (
  SELECT league_id, max(coalesce(try_strptime(GAME_DATE, '%Y-%m-%d'), try_strptime(GAME_DATE, '%b %d, %Y'),
                      try_strptime(GAME_DATE, '%m/%d/%Y %H:%M:%S'))::DATE) AS last_date
  FROM stored GROUP BY league_id
), fresh AS (
  SELECT b.* FROM batch b LEFT JOIN mark m USING (league_id)
  WHERE (m.last_date IS NULL OR b.gd > m.last_date)
    AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.league_id = b.league_id AND trim(s.Team) = trim(b.Team)
                    AND s.GAME_ID = b.GAME_ID)
), firsts AS (
  SELECT * EXCLUDE (rn, gd) FROM (
    SELECT *, row_number() OVER (PARTITION BY league_id, trim(Team), GAME_ID
                                 ORDER BY fetched_at, Team, GAME_DATE, MATCHUP) AS rn
    FROM fresh) WHERE rn = 1
)
SELECT GAME_ID, league_id, Team, GAME_DATE, MATCHUP, WL, PTS, fetched_at FROM stored
UNION ALL
SELECT GAME_ID, league_id, Team, GAME_DATE, MATCHUP, WL, PTS, fetched_at FROM firsts
