import random
from collections import Counter
from itertools import combinations

import pytest

from martwright.llm import url_rules
from martwright.llm.queries import URL_OVERRIDES
from martwright.llm.url_rules import classify_urls, label_by_content, mine_rules
from tests.llm.corpus import make_df
from tests.support import assert_rows


def make_labelled_urls_df(spark, rows):
    return make_df(spark, rows, "url string, unwanted boolean")


def make_pages_df(spark, urls):
    return make_df(spark, enumerate(urls), "page_id long, url string")


@pytest.mark.parametrize("broadcast_rows, tree_depth", [(1000, 10), (0, 10), (1000, 2)])
def test_mined_rules_match_brute_force(spark, monkeypatch, broadcast_rows, tree_depth):
    monkeypatch.setattr(url_rules, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(url_rules, "MAX_TREE_DEPTH", tree_depth)
    rng = random.Random(0)
    rows = [("http://free.bets.test/", None)]
    match_counts = Counter()
    unwanted_counts = Counter()
    for _ in range(400):
        host_labels, path = rng.sample(
            ["free", "bets", "news", "shop", "pills"], 2
        ), rng.choice("abc")
        is_unwanted = (
            {"free", "bets"} <= set(host_labels) or "pills" in host_labels
        ) != (rng.random() < 0.03)
        rows.append((f"http://{'.'.join(host_labels)}/{path}?bets", is_unwanted))
        tokens = sorted([*(f"host:{label}" for label in host_labels), f"path:{path}"])
        itemsets = [items for size in (1, 2, 3) for items in combinations(tokens, size)]
        match_counts.update(itemsets)
        unwanted_counts.update(itemsets * is_unwanted)
    candidates = [
        items
        for items, support in unwanted_counts.items()
        if support >= 3 and support >= 0.9 * match_counts[items]
    ]
    minimal_itemsets = [
        items
        for items in candidates
        if not any(set(other) < set(items) for other in candidates)
    ]
    rules_df = mine_rules(make_labelled_urls_df(spark, rows))
    assert_rows(
        rules_df.drop("anchor"),
        [
            (
                list(items),
                unwanted_counts[items],
                unwanted_counts[items] / match_counts[items],
            )
            for items in minimal_itemsets
        ],
    )
    unseen_df = make_pages_df(
        spark,
        [
            "http://FREE-bets.test",
            "http://free.test/bets",
            "ftp://pills.org/fr/1",
            "ftp://pills.org",
        ],
    )
    classified_df = classify_urls(unseen_df, rules_df, URL_OVERRIDES).select(
        "page_id", "verdict"
    )
    assert_rows(classified_df, enumerate(["block", "allow", "allow", "block"]))


def test_overrides_and_edge_case_urls(spark):
    cases = {
        "https://A.Example.NET/en/X?q=/de/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://example.com/de/://y": (
            "example.com",
            "/de/://y",
            "example.com/de/",
            "block",
        ),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "://É.net:80/a\nb": ("É.net:80", "/a\nb", None, "allow"),
        "http://org/fr/"
        + "long/" * 50_000: ("org", "/fr/" + "long/" * 50_000, "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    duplicated_df = make_pages_df(spark, cases).union(make_pages_df(spark, cases))
    classified_df = classify_urls(
        duplicated_df, mine_rules(make_labelled_urls_df(spark, [])), URL_OVERRIDES
    ).drop("combination")
    assert_rows(
        classified_df,
        [(page_id, *expected) for page_id, expected in enumerate(cases.values())],
    )


def test_frequent_long_url_avoids_combinatorial_explosion(spark):
    url = "http://spam.test/" + "/".join(f"part{i}" for i in range(200))
    rules_df = mine_rules(
        make_labelled_urls_df(
            spark, [(url, True), (None, True), ("http://fine.test/", False)] * 5
        )
    )
    assert (
        classify_urls(make_pages_df(spark, [url]), rules_df).first().verdict == "block"
    )
    assert classify_urls(make_pages_df(spark, []), rules_df).collect() == []


def test_mines_rule_from_least_predictive_tokens_of_long_urls(spark):
    long_path = "/".join(f"part{i}" for i in range(14))
    benign_rows = [
        (f"http://{host}/{path}", False)
        for host in ("free", "bets")
        for path in [long_path] + [""] * 20
    ]
    rules_df = mine_rules(
        make_labelled_urls_df(
            spark, benign_rows + [(f"http://free.bets/{long_path}", True)] * 5
        )
    )
    assert_rows(rules_df.drop("anchor"), [(["host:bets", "host:free"], 5, 1.0)])


@pytest.mark.parametrize("size, folders", [(4, 0), (5, 40)])
def test_mines_rules_requiring_many_tokens(spark, size, folders):
    words = list("abcde"[:size])
    path = "/".join(f"part{i}" for i in range(folders))
    hosts = [*combinations(words, size - 1), words]
    rows = [
        (f"http://{'.'.join(host)}/{path}", len(host) == size) for host in hosts
    ] * 5
    assert_rows(
        mine_rules(make_labelled_urls_df(spark, rows)).drop("anchor"),
        [([f"host:{word}" for word in words], 5, 1.0)],
    )


def test_label_by_content_matches_whole_words(spark):
    pages_df = make_df(
        spark,
        [("a", "<b>Casino</b>"), ("b", "occasino"), ("c", None)],
        "url string, html string",
    )
    assert_rows(
        label_by_content(pages_df, ["casino"]), [("a", True), ("b", False), ("c", None)]
    )
