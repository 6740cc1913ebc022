"""League tables, late arrivals and schedule pages on rows made up for the tests."""

from datetime import date
from courtline.sources.html import html_schedule_extract
from courtline.sources.schemas import RAW_TABLES


def test_schedule_pages_in_any_layout(spark):
    page = ("<TABLE><TR><TH>Menu</TH></TR></TABLE><!-- <table><tr><th>Date</th></tr></table> --><TABLE><THEAD><TR>"
            "<TH>Home/Neutral</TH><TH><b>Date</b></TH><TH>Visitor/Neutral</TH></TR></THEAD><TR><TD>Ann &amp; Co</TD>"
            "<TH scope='row'><a href='x'>Sun, Feb 15, 2026</a></TH><TD>\n  Bee&nbsp;\n Town </TD></TR>"
            "<TR><TD>Old</TD><TD>Sat, Feb 14, 2026</TD><TD>Bee</TD></TR><TR><TD>Cut</TD><TD>Mon, Feb 16, 2026</TD><TD>of")
    pages = spark.createDataFrame([(1, 7, "february", page)], RAW_TABLES["schedule_pages"])
    aliases = spark.createDataFrame([("Ann & Co", "ANN", "full_name"), ("Bee Town", "BEE", "name_alias")],
                                    "alias string, code string, kind string")
    found = [tuple(r) for r in html_schedule_extract(pages, aliases, "2026-02-15").collect()]
    assert found == [(7, date(2026, 2, 15), "ANN", "BEE")]
