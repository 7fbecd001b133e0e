from datetime import datetime

from keyflow.llm import url_lists as U

DAY = lambda d: datetime(2025, 1, d)
ENTRIES = [("Bad.com", True, DAY(5)), ("bad.com", False, DAY(10)), ("bad.com", True, DAY(20)), ("ok.org/ads/", True, DAY(1)),
           ("shop.bad.com", True, DAY(9)), ("tie.net", False, DAY(3)), ("tie.net", True, DAY(3)), (None, True, DAY(1)), ("late.io", True, None)]
CAPTURES = [
    ("http://bad.com/", DAY(4), None), ("http://bad.com/", DAY(5), "bad.com"), ("https://www.BAD.com:80/x?y", DAY(9), "bad.com"),
    ("http://bad.com", DAY(10), None), ("http://shop.bad.com", DAY(15), "shop.bad.com"), ("http://shop.bad.com", DAY(25), "shop.bad.com"),
    ("http://notbad.com", DAY(25), None), ("http://ok.org/ads/1", DAY(2), "ok.org/ads"), ("http://u@ok.org/adsx", DAY(2), None), ("http://ok.org/?/ads", DAY(2), None),
    ("http://tie.net", DAY(3), "tie.net"), ("http://late.io", DAY(30), None), (None, DAY(3), None), ("no url", DAY(3), None), ("http://bad.com", None, None),
    ("http://tie.net", DAY(3), "tie.net")]


def test_captures_are_judged_at_their_fetch_time(spark):
    captures = spark.createDataFrame([(*c, "x") for c in CAPTURES], "url string, fetched_at timestamp, want string, pattern string")
    found = U.judge_urls(captures, spark.createDataFrame(ENTRIES, "pattern string, listed boolean, dated timestamp"))
    rows = found.collect()
    assert len(rows) == len(CAPTURES) and found.columns == [*captures.columns, "listing"]
    for r in rows:
        assert (r.listing.pattern, r.listing.listed) == (r.want, r.want is not None), r


def test_empty_lists_and_captures(spark):
    captures = spark.createDataFrame([(*c[:2],) for c in CAPTURES], "url string, fetched_at timestamp")
    entries = spark.createDataFrame(ENTRIES, "pattern string, listed boolean, dated timestamp")
    assert U.judge_urls(captures, entries.limit(0)).where("listing.listed").count() == 0
    assert U.judge_urls(captures.limit(0), entries).count() == 0
