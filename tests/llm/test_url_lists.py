"""Captures judged by URL lists, against a plain loop over all entries."""

import datetime as dt
import random

from ledgerlake.llm.url_lists import judge_captures

CAPTURES = "page_id long, url string, fetched_at timestamp, entries string"
CHANGES = "pattern string, verdict string, action string, changed_at timestamp"


def plain_verdict(host, time, changes):
    best = None
    for pattern in {p.lower() for p, _, _, _ in changes}:
        if host is None or time is None or not (host == pattern or host.endswith("." + pattern)):
            continue
        for verdict in ("block", "allow"):
            past = [(at, action) for p, v, action, at in changes if p.lower() == pattern and v == verdict and at <= time]
            if past and max(past)[1] == "add":
                best = max(best or (0,), (len(pattern), verdict == "allow", pattern, verdict, max(past)[0]))
    return best and best[2:]


def test_random_captures_against_a_plain_loop(spark):
    # Made-up hosts and list changes.
    rng = random.Random(5)
    day = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(40))
    hosts = ["a.example", "b.a.example", "c.b.a.example", "ba.example", "d.test", "test", "example"]
    changes = [(rng.choice(hosts[:6]).replace("d.", "D."), rng.choice(["block", "allow"]), rng.choice(["add", "remove"]), day()) for _ in range(40)]
    captures = [(i, f"https://{rng.choice(hosts)}/p{i}", day(), "own") for i in range(300)]
    captures += [(300, "https://d.test/", dt.datetime(9999, 1, 1), None), (301, None, day(), None), (302, "https://d.test/", None, None), (302, "no address", day(), None)]
    found = judge_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(changes, CHANGES)).collect()
    assert len(found) == len(captures) and {r.entries for r in found} == {"own", None}
    for row in found:
        want = plain_verdict(row.host, row.fetched_at, changes)
        assert (row.pattern and (row.pattern, row.verdict, row.listed_since)) == want
        assert row.blocked == bool(want and want[1] == "block")


def test_empty_captures_and_lists(spark):
    one = spark.createDataFrame([(1, "https://a.example/", dt.datetime(2024, 1, 1), None)], CAPTURES)
    changes = spark.createDataFrame([], CHANGES)
    assert [(r.host, r.verdict, r.blocked) for r in judge_captures(one, changes).collect()] == [("a.example", None, False)]
    assert judge_captures(one.limit(0), changes).count() == 0
