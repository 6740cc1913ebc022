"""Elo ratings: an ordered fold over each league's games.

Each row reads the opponent's *current* rating, so ratings are neither a window nor separable
by team: a league (strictly, a connected set of teams that play each other) must be folded in
order. The plan ships only six narrow columns to Python: rows are hash-partitioned by league,
sorted within each partition by (league_id, game_date, team) with Spark's spilling sort, and
folded by `mapInArrow` one Arrow batch at a time. The fold keeps only the ratings of the current
league in memory, never a whole group, so a very large league streams through one task in
bounded memory; other leagues run in parallel tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import config

ELO_SCHEMA = T.StructType([
    T.StructField("league_id", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("elo", T.DoubleType()),
    T.StructField("elo_post", T.DoubleType()),
])


def _make_fold(start: float, k: float, home: float, scale: float):
    def fold(batches):
        import pyarrow as pa

        league = object()
        ratings: dict = {}
        for b in batches:
            lg = b.column("league_id").to_pylist()
            tm = b.column("team").to_pylist()
            op = b.column("opponent").to_pylist()
            hm = b.column("is_home").to_pylist()
            wn = b.column("win").to_pylist()
            known = b.column("elo_post").to_pylist()
            n = len(lg)
            pre = [0.0] * n
            post = [0.0] * n
            get = ratings.get
            for i in range(n):
                if lg[i] != league:
                    league = lg[i]
                    ratings = {}
                    get = ratings.get
                r = get(tm[i], start)
                ro = get(op[i], start)
                h = home if hm[i] == 1 else -home
                w = 0.5 if wn[i] is None else float(wn[i])
                e = 1.0 / (1.0 + 10.0 ** ((ro - r - h) / scale))
                r2 = r + k * (w - e) if known[i] is None else known[i]
                ratings[tm[i]] = r2
                pre[i] = r
                post[i] = r2
            yield pa.RecordBatch.from_arrays(
                [b.column("league_id"), b.column("team"), b.column("game_date"),
                 pa.array(pre, pa.float64()), pa.array(post, pa.float64())],
                names=["league_id", "team", "game_date", "elo", "elo_post"])

    return fold


def elo_rating(games: DataFrame, start: float = config.ELO_START, k: float = config.ELO_K,
               home_advantage: float = config.ELO_HOME_ADVANTAGE, scale: float = config.ELO_SCALE) -> DataFrame:
    """Per team-game the rating going into the game (elo) and after it (elo_post).

    Rows are processed per league in (game_date, team) order; every team starts at `start`; only
    the row's own team is updated: r' = r + k (w - E), E = 1 / (1 + 10^((r_opp - r - h) / scale)),
    h = +home_advantage at home and -home_advantage away, w = 0.5 for a missing result. A team seen
    only as an opponent keeps the starting rating. Rows may carry a known `elo_post`, which then stands:
    earlier games with their ratings let a league go on from there.
    """
    known = F.col("elo_post") if "elo_post" in games.columns else F.lit(None)
    narrow = games.select(F.col("league_id").cast("long").alias("league_id"), "team", "game_date",
                          "opponent", F.col("is_home").cast("int").alias("is_home"),
                          F.col("win").cast("int").alias("win"), known.cast("double").alias("elo_post"))
    ordered = narrow.repartition("league_id").sortWithinPartitions("league_id", "game_date", "team")
    return ordered.mapInArrow(_make_fold(start, k, home_advantage, scale), ELO_SCHEMA)


def with_elo(games: DataFrame) -> DataFrame:
    """`games` with `elo` and `elo_post`, dealt out by team for the windows over a team's games.

    The narrow ratings travel to the games in the shuffle that those windows need anyway. Team-games are unique.
    """
    rest = [c for c in games.columns if c != "elo_post"]
    both = games.select(*rest).unionByName(elo_rating(games).withColumn("_rated", F.lit(True)), allowMissingColumns=True)
    same = Window.partitionBy("league_id", "team", "game_date")
    return (both.repartition("league_id", "team")
            .withColumns({c: F.max(c).over(same) for c in ("elo", "elo_post")}).filter("_rated IS NULL").drop("_rated"))


def top_per_league(df: DataFrame, value: str, k: int, out_cols: list[str], tiebreak: str = "team") -> DataFrame:
    """The k rows with the highest `value` per league, ranked 1..k, ties by `tiebreak` ascending.

    `row_number() <= k` lets Spark insert a per-partition group limit before the shuffle, so a
    large league contributes at most k rows per map task.
    """
    w = Window.partitionBy("league_id").orderBy(F.col(value).desc_nulls_last(), F.col(tiebreak))
    return (df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("league_id", "rank", *out_cols))


def elo_leaders(elo: DataFrame, k: int = 5) -> DataFrame:
    """Top k teams per league by the rating after their latest game."""
    last = elo.groupBy("league_id", "team").agg(
        F.max_by("elo_post", "game_date").alias("elo"), F.max("game_date").alias("last_game"))
    return top_per_league(last, "elo", k, ["team", "elo", "last_game"])
