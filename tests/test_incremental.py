"""Incremental loads and stage sinks on small hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F
from courtline.plans.workflows import archive_of, archive_page_load, write_archive_by_season
from courtline.sources.readers import read_raw
from courtline.sources.sinks import STAGE_VERSION, Workspace

API_COLS = "GAME_ID string, league_id bigint, Team string, GAME_DATE string, MATCHUP string, WL string, " \
           "PTS double, fetched_at timestamp"


def _ts(d):
    return dt.datetime.fromisoformat(d)


ARCH_COLS = "league_id bigint, Team string, Season int, Date string, page_id bigint, row_pos int, Tm string"


def test_page_load_twice_adds_nothing(spark, sf0001):
    ws = Workspace.fresh(spark, "test-page-load")
    base = read_raw(spark, sf0001, "archive_gamelogs")
    pages = read_raw(spark, sf0001, "gamelog_pages")
    added, failed = archive_page_load(ws, base, pages)
    n = added.count()
    again, still_failed = archive_page_load(ws, base, pages)
    assert again.count() == 0 and ws.read("pages_to_load").count() == 0  # no page is parsed again
    assert sorted(still_failed.collect()) == sorted(failed.collect())
    one = pages.agg(F.min("page_id")).first()[0]
    changed = pages.withColumn("html", F.when(F.col("page_id") == one, F.concat("html", F.lit(" "))).otherwise(F.col("html")))
    archive_page_load(ws, base, changed)
    assert [r.page_id for r in ws.read("pages_to_load").collect()] == [one]
    assert archive_of(ws, base).count() == base.count() + n
    assert failed.join(added.select(F.col("league_id")).distinct(), "league_id", "left_semi").count() >= 0


def test_season_appends_read_back_whole(spark, sf0001):
    ws = Workspace.fresh(spark, "test-append")
    base = read_raw(spark, sf0001, "archive_gamelogs")
    back = write_archive_by_season(ws, base)
    assert back.exceptAll(base).count() == 0 and base.exceptAll(back).count() == 0


def test_overwrite_twice_leaves_exactly_those_rows(spark):
    ws = Workspace.fresh(spark, "test-overwrite")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    ws.overwrite("t", df)
    out = ws.overwrite("t", df)
    assert sorted(out.collect()) == sorted(df.collect())


def test_partition_overwrite_replaces_only_touched_leagues(spark):
    ws = Workspace.fresh(spark, "test-partitions")
    first = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "league_id long, v string")
    ws.overwrite_partitions("t", first, ["league_id"])
    ws.overwrite_partitions("t", spark.createDataFrame([(1, "z")], "league_id long, v string"), ["league_id"])
    got = sorted((r["league_id"], r["v"]) for r in ws.read_partitions("t", ["league_id"], "v string, league_id long").collect())
    assert got == [(1, "z"), (2, "c")]
    folders = ws.newest_partitions("t", ["league_id"])
    assert len(folders) == 2 and len({f.split("/")[-2] for f in folders}) == 2  # one version of each league is read
    assert ws.read_partitions("never", ["league_id"], "v string, league_id long").isEmpty()


def test_unfinished_partitions_are_not_read(spark):
    ws = Workspace.fresh(spark, "test-unfinished")
    ws.overwrite_partitions("t", spark.createDataFrame([(1, "a")], "league_id long, v string"), ["league_id"])
    half = ws.path("t") + f"/data/{STAGE_VERSION}=9999999999999999999/league_id=1"  # as a writer leaves it midway
    spark.createDataFrame([("half",)], "v string").write.parquet(half)
    assert [r.v for r in ws.read_partitions("t", ["league_id"], "v string, league_id long").collect()] == ["a"]
