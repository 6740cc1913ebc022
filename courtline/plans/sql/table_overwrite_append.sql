-- Rows per season of the archive: what a season-by-season append must read back.
SELECT Season, count(*) AS rows FROM archive_gamelogs GROUP BY Season
