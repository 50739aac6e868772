import pytest

from rosterlink.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("a.org", "/x", "block"), ("com", "/fr/", "allow"), ("b.a.org", "/", "block"),
         ("net", "/", "allow"), ("net", "/", "block"), (None, "/", "block")]

CASES = [
    (None, ("", "", None, "allow")),
    ("", ("", "", None, "allow")),
    ("no scheme.org/x", ("", "", None, "allow")),
    ("http://A.ORG/x1?q#f", ("a.org", "/x1", "a.org/x", "block")),
    ("http://a.org/X", ("a.org", "/X", "org/", "allow")),
    ("http://a.org", ("a.org", "", None, "allow")),
    ("http://notorg/", ("notorg", "/", None, "allow")),
    ("http://c.b.a.org/x", ("c.b.a.org", "/x", "b.a.org/", "block")),
    ("http://x.com?y/fr/", ("x.com", "", None, "allow")),
    ("http://x.com/fr/" + "y" * 100_000, ("x.com", "/fr/" + "y" * 100_000, "com/fr/", "allow")),
    ("http://x.net/", ("x.net", "/", "net/", "block")),
]


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_longest_rule_wins(spark, rules):
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, (u, _) in enumerate(CASES)] * 2,
                                  "page_id int, url string, rule string, host string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(CASES)
    for row in got:
        assert tuple(row)[1:] == CASES[row.page.page_id][1]
        assert row.page.rule == "clash"


def test_no_pages_and_no_rules(spark, rules):
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0)).first().verdict == "allow"
