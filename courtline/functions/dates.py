"""Lenient date parsing as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline import config


def _try_date(c: Column, fmt: str) -> Column:
    if "H" in fmt:
        return F.to_date(F.try_to_timestamp(c, F.lit(fmt)))
    return F.try_to_date(c, fmt)


def parse_game_date(c: Column | str, formats=config.API_DATE_FORMATS) -> Column:
    """First format that parses wins; text that fits none (or is an impossible date) gives null.

    Month names match in any case ("OCT 25, 2025" and "Oct 25, 2025" both parse).
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[_try_date(c, f) for f in formats])


def parse_archive_date(c: Column | str) -> Column:
    """Archive dates such as "Sat, Oct 21, 2023": the weekday is dropped, then "MMM d, yyyy"."""
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(F.trim(c), r"^[A-Za-z]+,\s*", "")
    return F.try_to_date(stripped, config.ARCHIVE_DATE_FORMAT)


def utc_date(c: Column | str) -> Column:
    """Calendar date of an ISO-8601 instant such as "2026-02-21T20:30:00Z" (session time zone UTC)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(F.coalesce(F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
                                F.try_to_timestamp(c)))


def season_of(day: Column | str) -> Column:
    """The season a day belongs to: seasons begin in July and are named by the year they end in."""
    return F.year(day) + (F.month(day) >= 7).cast("int")
