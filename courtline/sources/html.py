"""Game-log and schedule tables extracted from raw HTML pages, entirely with JVM-side SQL functions.

The pages are machine-generated and their tables are not nested, so regular expressions suffice:
comments are stripped, tables, rows and cells are cut out with `regexp_extract_all`, tags are
removed and entities decoded. Header names become map keys, so each data row is a map
from column name to cell text. A truncated page still yields its complete rows.
"""

from __future__ import annotations

from html import unescape
from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.dates import parse_archive_date
from courtline.sources.readers import spread

# Character entities by name, and the numbers 128 to 159, which pages use for the characters of Windows-1252.
ENTITIES = {**{name: chr(code) for name, code in name2codepoint.items()}, "apos": "'",
            **{f"#{n}": unescape(f"&#{n};") for n in range(128, 160)}}
# Header spellings renamed to column-safe names.
HEADER_RENAMES = [("FG%", "FGPct"), ("3P%", "FG3Pct"), ("FT%", "FTPct")]
ARCHIVE_COLUMNS = ["Date", "HomeAway", "Opp", "Tm", "Opp_1", "FGPct", "FG3Pct", "FTPct", "TRB", "AST", "STL",
                   "BLK", "TOV"]


def _entity_text(token: Column) -> Column:
    """The character that an entity such as `&eacute;`, `&#233;` or `&#xE9;` stands for; other text as it is."""
    hexadecimal, decimal = (F.regexp_extract(token, p, 1) for p in (r"^&#[xX]([0-9A-Fa-f]{1,6});$", r"^&#0*([0-9]{1,7});$"))
    number = F.when(hexadecimal != "", F.conv(hexadecimal, 16, 10)).when(decimal != "", decimal).cast("bigint")
    character = F.when(number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF),
                       F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32"))
    names = F.str_to_map(F.lit("\n".join(f"{k}\t{v}" for k, v in ENTITIES.items())), F.lit("\n"), F.lit("\t"))
    name = F.coalesce(F.concat(F.lit("#"), number.cast("string")), F.regexp_extract(token, r"^&(\w+);$", 1))
    return F.coalesce(F.try_element_at(names, name), character, token)


def decoded(text: Column) -> Column:
    """Text with its entities decoded once: `&amp;lt;` becomes `&lt;`."""
    tokens = F.regexp_extract_all(text, F.lit(r"(&#?\w+;|[^&]+|&)"), F.lit(1))
    return F.when(text.contains("&"), F.array_join(F.transform(tokens, _entity_text), "")).otherwise(text)


def cell_text(c: Column) -> Column:
    """Tags removed, entities decoded, runs of white space made one space, trimmed."""
    return F.trim(F.regexp_replace(decoded(F.regexp_replace(c, r"<[^>]*>", "")), r"(?U)\s+", " "))


def _cells(row: Column, tag: str = "t[dh]") -> Column:
    return F.transform(F.regexp_extract_all(row, F.lit(rf"(?is)<{tag}[^>]*>(.*?)</{tag}>"), F.lit(1)), cell_text)


def _dedupe_names(names: Column) -> Column:
    """A name seen before gets suffix _1, _2, ... in order of appearance."""
    def one(x, i):
        seen = F.size(F.filter(F.slice(names, 1, i), lambda y: y == x))
        return F.when(seen > 0, F.concat(x, F.lit("_"), seen.cast("string"))).otherwise(x)
    return F.transform(names, one)


def _rename(names: Column) -> Column:
    def one(x):
        for a, b in HEADER_RENAMES:
            x = F.replace(x, F.lit(a), F.lit(b))
        return x
    return F.transform(names, one)


def first_table_with(html: Column, header: str) -> Column:
    """The first table, outside comments, whose header cells include `header` (null if none)."""
    clean = F.regexp_replace(html, r"(?is)<!--.*?(-->|$)", "")
    tables = F.regexp_extract_all(clean, F.lit(r"(?is)(<table.*?(?:</table>|$))"), F.lit(1))
    hit = F.filter(tables, lambda t: t.rlike(rf"(?i:<th)[^>]*>(?:\s|<[^>]*>)*{header}(?:\s|<[^>]*>)*(?i:</th>)"))
    return F.try_element_at(hit, F.lit(1))


def table_rows(pages: DataFrame, header: str, venue_index: int | None = None) -> DataFrame:
    """One row per complete data row of each page's table: page columns, `row_pos` and a `cells` map.

    Names come from the table's last header row; the column at `venue_index` (1-based) is renamed
    HomeAway; repeated names get suffixes. Header rows repeated inside the body, and rows whose
    cell count differs from the header's, are dropped. Each step is its own projection so every
    regular expression runs once per page.
    """
    other = [c for c in pages.columns if c != "html"]
    p = spread(pages, "page_id").select(*other, first_table_with(F.col("html"), header).alias("_t"))
    p = p.select(*other,
                 F.regexp_extract_all(F.regexp_extract(F.col("_t"), r"(?is)<thead[^>]*>(.*?)</thead>", 1),
                                      F.lit(r"(?is)<tr[^>]*>(.*?)</tr>"), F.lit(1)).alias("_head_rows"),
                 F.regexp_extract_all(F.col("_t"), F.lit(r"(?is)<tr[^>]*>(.*?)</tr>"), F.lit(1)).alias("_rows"))
    header_row = F.when(F.size("_head_rows") > 0, F.element_at("_head_rows", -1)).otherwise(
        F.try_element_at(F.filter("_rows", lambda r: r.rlike("(?i)<th")), F.lit(1)))
    p = p.select(*other, _cells(header_row, "th").alias("_names0"),
                 F.filter("_rows", lambda r: r.rlike("(?i)<td")).alias("_body"))
    names = F.col("_names0")
    if venue_index is not None:
        names = F.transform(names, lambda x, i: F.when(i == venue_index - 1, F.lit("HomeAway")).otherwise(x))
    p = p.withColumn("_names1", names)
    p = p.withColumn("_names", _rename(_dedupe_names(F.col("_names1"))))
    # Cells are cut out before the explode: a generated column is computed once, whereas a
    # projection after it would be inlined into each later filter and re-run per reference.
    # The outer explode keeps the optimizer from inferring a non-empty filter below it, which
    # would inline (and so repeat) the whole page parse; pages without rows are dropped next.
    p = p.select(*other, "_names", F.transform("_body", lambda r: _cells(r)).alias("_body_cells"))
    rows = p.select(*other, "_names", F.posexplode_outer("_body_cells").alias("row_pos", "_vals"))
    rows = rows.filter(F.col("_vals").isNotNull() & (F.size("_vals") == F.size("_names")))
    return rows.select(*other, "row_pos", F.map_from_arrays("_names", "_vals").alias("cells"))


def html_gamelog_extract(pages: DataFrame) -> DataFrame:
    """Game rows of team-season pages as text columns named by the page's header.

    Rows whose Date is not a valid date are dropped; each row carries the page's league, team
    (as Team) and season (as Season).
    """
    rows = table_rows(pages, "Date", venue_index=4)
    cols = [F.col("cells").getItem(c).alias(c) for c in ARCHIVE_COLUMNS]
    out = rows.select("page_id", "league_id", F.col("team").alias("Team"), F.col("season").alias("Season"),
                      "row_pos", *cols)
    return out.filter(parse_archive_date("Date").isNotNull())


def html_schedule_extract(pages: DataFrame, aliases: DataFrame, as_of: str) -> DataFrame:
    """Fixtures of monthly and playoff schedule pages: visitor is away, home is home.

    Dates such as "Sat, Feb 21, 2026" keep from `as_of` on; team names resolve to codes through
    full names and name aliases, else stay as written.
    """
    from courtline.operators.teams import name_lookup, resolve

    rows = table_rows(pages, "Date")
    d = parse_archive_date(F.col("cells").getItem("Date"))
    out = rows.select("league_id", d.alias("game_date"),
                      F.col("cells").getItem("Visitor/Neutral").alias("away_name"),
                      F.col("cells").getItem("Home/Neutral").alias("home_name"))
    out = out.filter(F.col("game_date").isNotNull() & (F.col("game_date") >= F.to_date(F.lit(as_of)))
                     & (F.col("home_name") != "") & (F.col("away_name") != ""))
    names = name_lookup(aliases)
    out = resolve(out, F.col("home_name"), names, "home")
    out = resolve(out, F.col("away_name"), names, "away")
    return out.select("league_id", "game_date", "home", "away").distinct()
