from __future__ import annotations

from ledgerline.llm.url_filter import UrlRule, judge_urls, mine_url_rules


def test_planted_combination_is_mined_and_blocks(spark):
    """Made-up pages are bad where a casino host has a bonus path; either word alone is harmless."""
    urls = [(f"http://{host}.site{i}.org/{path}/{i}", host == "casino" and path == "bonus") for i in range(60) for host in ("casino", "news") for path in ("bonus", "about")]
    mined = mine_url_rules(spark.createDataFrame([*urls, (None, True), ("http://x.org/", None)], "url string, bad boolean"))
    pages = [
        (1, "https://casino.new.org/bonus/7"), (2, "https://casino.new.org/about/7"), (3, "https://news.new.org/bonus/7"),
        (4, "https://casino.good.org/bonus/7"), (5, None), (1, "https://casino.new.org/bonus/7"),
    ]
    judged = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), [UrlRule("allow", "good.org", "/")], mined).collect()
    assert sorted((r["page_id"], r["verdict"], r["rule"]) for r in judged if r["page_id"] != 4) == [
        (1, "block", None), (1, "block", None), (2, "allow", None), (3, "allow", None), (5, "allow", None),
    ]
    assert [(r["verdict"], r["rule"]) for r in judged if r["page_id"] == 4] == [("allow", "good.org/")]
    assert {r["confidence"] for r in judged if r["page_id"] == 1} == {1.0}


def test_nothing_is_mined_from_few_labels(spark):
    assert mine_url_rules(spark.createDataFrame([("http://a.b/c", True)], "url string, bad boolean")).count() == 0
    assert mine_url_rules(spark.createDataFrame([], "url string, bad boolean")).count() == 0
