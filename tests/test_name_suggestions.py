"""Suggested countries for dropped feed names against plain Python, and on made-up names."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
import regex

from starhouse import jobs
from starhouse.plans.name_suggestions import suggest_feed_names
from starhouse.plans.warehouse import current_warehouse


def _words(name):
    return [w.upper() for w in regex.findall(r"[\p{L}\p{Nd}]+", name)]


def _slip(a, b):
    if a == b:
        return 0
    if min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return None
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rests = [(a[same + 1:], b[same + 1:]), (a[same + 1:], b[same:]), (a[same:], b[same + 1:])]
    return 1 if any(x == y for x, y in rests) else None


def _plain(unmatched, countries):
    want = {}
    for feed, name, occurrences in unmatched:
        said, fits = _words(name), defaultdict(set)
        for country in set(countries):
            words = _words(country)
            for start in range(len(said) - len(words) + 1 if words else 0):
                slips = [_slip(a, b) for a, b in zip(said[start:], words)]
                if None not in slips:
                    fits[sum(slips), -len(words)].add(country)
        winners = fits[min(fits)] if fits else ()
        want |= {(feed, name, c): (min(fits)[0], len(winners), occurrences) for c in winners}
    return want


def _found(df):
    rows = df.collect()
    found = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_feeds(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    unmatched = [tuple(r) for r in jobs.unmatched_feed_names(spark, folder).collect()]
    countries = [r.nm_country for r in current_warehouse(spark, folder).table("dim_country").collect()]
    assert _found(jobs.suggest_feed_names(spark, folder)) == _plain(unmatched, countries)


def test_made_up_names(spark):
    countries = ["Guinea", "Equatorial Guinea", "Guinea-Bissau", "Niger", "Nigeria", "Chad", "Straßburg", "Republic of Elbonia",
                 "Republic of Sylvania", "--", "Nova Nova Terra", "𝒜land", "Ålands"]
    names = ["Equatorial Guinae", "Equatorial Guine", "the guinea bissau area", "Nigeri", "Chat", "CHAD, Rep.", "strassburg!",
             "Republik of Elbonia", "Elbonia Republic of", "of Sylvania", "nova nova nova tera", "", "?", "Áland Ålandz", "𝒜landx",
             "Guinea Guinea-Bisau", "x" * 5000, "Republic of Sylvania Republic of Elbonia"]
    unmatched = [(feed, name, n) for n, name in enumerate(names) for feed in ("survey", "indicator")]
    df = suggest_feed_names(spark.createDataFrame(unmatched, "feed string, name string, occurrences bigint"),
                            spark.createDataFrame([(c,) for c in countries * 2], "nm_country string"))
    want = _plain(unmatched, countries)
    assert _found(df) == want and len(want) > 20
    assert want["survey", "Nigeri", "Niger"] == want["survey", "Nigeri", "Nigeria"] == (1, 2, 3)


def test_nothing_to_suggest(spark):
    none = spark.createDataFrame([], "feed string, name string, occurrences bigint")
    countries = spark.createDataFrame([("Niger",)], "nm_country string")
    assert suggest_feed_names(none, countries).count() == 0
