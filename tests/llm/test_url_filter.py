"""Tests for listed and mined URL filter rules. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

from lakecensus.llm.queries import URL_RULES, url_verdicts
from lakecensus.llm.url_filter import apply_listed_rules, apply_rules, mine_rules
from tests.llm.corpus import (
    ASCII_LOWER,
    create_df,
    random_words,
    table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, without_broadcasts

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string"
LABELLED_SCHEMA = "url string, blocked boolean"


def expected_rule_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.translate(ASCII_LOWER)
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def test_listed_rules_handle_edge_case_urls_without_broadcasts(spark):
    urls = [
        None,
        "",
        "a.example.net/en/",
        "http://a.example.net",
        "http://A.Example.NET/en/x?y=/de/#z",
        "http://a.example.net/EN/",
        "http://badexample.net/en/",
        "http://net/",
        "http://example.net:80/",
        "http://example.com?next=http://example.com/de/",
        "://É.example.org/fr/a\nb",
        "http://" + "a." * 100_000 + "example.com/de/" + "b" * 100_000,
    ]
    pages = [*enumerate(urls), (None, urls[4]), (None, urls[5])]
    with without_broadcasts(spark):
        pages_df = with_conflicting_columns(create_df(spark, pages * 2, PAGE_SCHEMA))
        verdicts_df = apply_listed_rules(
            pages_df, create_df(spark, URL_RULES, RULE_SCHEMA)
        )
        assert_same_rows(
            verdicts_df,
            [(i, url, *expected_rule_verdict(url, URL_RULES)) for i, url in pages],
        )


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    rng = random.Random(9)

    def make_example():
        host = rng.sample(["free", "win", "news", "shop", "blog"], 2)
        path = rng.choice("abcd")
        blocked = {"free", "win"} <= set(host) or ("shop" in host and path == "a")
        tokens = [*(f"host:{word}" for word in [*host, "example"]), f"path:{path}"]
        url = f"http://{'-'.join(host)}.example/{path}/{rng.randrange(999)}"
        return url, blocked, sorted(tokens)

    labelled, unseen = ([make_example() for _ in range(300)] for _ in range(2))
    total_counts = Counter()
    blocked_counts = Counter()
    for _, blocked, tokens in labelled:
        itemsets = [frozenset(s) for n in range(1, 5) for s in combinations(tokens, n)]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * blocked)
    candidates = {
        s
        for s in blocked_counts
        if blocked_counts[s] >= 6 and blocked_counts[s] >= 0.95 * total_counts[s]
    }
    minimal_itemsets = {
        s for s in candidates if not any(other < s for other in candidates)
    }

    rows = [
        *(row[:2] for row in labelled),
        (None, False),
        ("http://free-win.example/", None),
    ]
    rules_df = mine_rules(create_df(spark, rows, LABELLED_SCHEMA), min_count=6)
    assert {
        frozenset(rule.antecedent) for rule in rules_df.collect()
    } == minimal_itemsets and len(minimal_itemsets) == 2

    pages_df = create_df(spark, enumerate(url for url, *_ in unseen), PAGE_SCHEMA)
    listed_rules_df = create_df(spark, [("example", "/d/", "allow")], RULE_SCHEMA)
    verdicts_df = apply_rules(apply_listed_rules(pages_df, listed_rules_df), rules_df)
    expected = [(url, blocked and "/d/" not in url) for url, blocked, _ in unseen]
    assert_same_rows(verdicts_df.selectExpr("url", "verdict = 'block'"), expected)


def test_frequent_long_url_avoids_combinatorial_explosion(spark):
    long_url = "http://bad.example/" + "/".join(random_words(random.Random(1), 60))
    rules_df = mine_rules(
        create_df(
            spark,
            [(long_url, True), ("http://good.example/", False)] * 20,
            LABELLED_SCHEMA,
        )
    )
    pages_df = create_df(
        spark, [(1, long_url), (2, "http://good.example/"), (3, None)], PAGE_SCHEMA
    )
    verdicts_df = apply_rules(
        apply_listed_rules(pages_df, create_df(spark, [], RULE_SCHEMA)), rules_df
    )
    assert_same_rows(
        verdicts_df.select("id", "verdict"), [(1, "block"), (2, "allow"), (3, "allow")]
    )


def make_url(words):
    return "http://site.example/" + "/".join(words)


def test_mines_pair_of_low_confidence_tokens_among_many_frequent_tokens(spark):
    filler_words = random_words(random.Random(2), 40)
    rows = [
        (make_url(["free", "win", *filler_words]), True),
        (make_url(filler_words), False),
    ] * 10
    rows += [(make_url([word, *filler_words]), False) for word in ("free", "win")] * 5
    rows += [(make_url([word]), False) for word in ("free", "win")] * 50
    rules_df = mine_rules(create_df(spark, rows, LABELLED_SCHEMA))
    assert rules_df.collect() == [(["path:free", "path:win"], 10 / len(rows), 1)]

    pages_df = create_df(
        spark,
        [(1, make_url(["win", "free"])), (2, make_url(["win", *filler_words]))],
        PAGE_SCHEMA,
    )
    verdicts_df = apply_rules(
        apply_listed_rules(pages_df, create_df(spark, [], RULE_SCHEMA)), rules_df
    )
    assert_same_rows(verdicts_df.select("id", "verdict"), [(1, "block"), (2, "allow")])


def test_rules_mined_from_long_urls_match_brute_force(spark):
    rng = random.Random(5)
    paths = [
        sorted(rng.sample("abcdefghijklmn", rng.randint(3, 13))) for _ in range(60)
    ]
    rows = [(path, {"a", "b"} <= set(path) or rng.random() < 0.2) for path in paths]
    total_counts = Counter()
    blocked_counts = Counter()
    for path, blocked in rows:
        itemsets = [
            frozenset(s) for n in range(len(path)) for s in combinations(path, n + 1)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * blocked)
    minimal_itemsets = []
    for itemset in sorted(blocked_counts, key=len):
        if (
            blocked_counts[itemset] >= 3
            and blocked_counts[itemset] / total_counts[itemset] >= 0.95
        ):
            minimal_itemsets += (
                [] if any(other < itemset for other in minimal_itemsets) else [itemset]
            )
    assert set(map(len, minimal_itemsets)) == {2, 4, 5, 6}

    rules_df = mine_rules(
        create_df(
            spark, [(make_url(path), label) for path, label in rows], LABELLED_SCHEMA
        )
    )
    actual_df = rules_df.selectExpr(
        "replace(array_join(sort_array(antecedent), ''), 'path:')",
        "support",
        "confidence",
    )
    expected = [
        (
            "".join(sorted(s)),
            blocked_counts[s] / len(rows),
            blocked_counts[s] / total_counts[s],
        )
        for s in minimal_itemsets
    ]
    assert_same_rows(actual_df, expected)


def test_empty_input(spark, tmp_path):
    create_df(spark, [], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert url_verdicts(spark, str(tmp_path)).isEmpty()


def test_url_verdicts_on_pages_table(spark, medium_lake):
    verdicts_by_id = {
        row.page_id: row for row in url_verdicts(spark, medium_lake).collect()
    }
    pages = table_rows(medium_lake, "pages", "page_id", "url")
    assert len(verdicts_by_id) == len(pages)
    for page_id, url in pages:
        *expected_fields, verdict = expected_rule_verdict(url, URL_RULES)
        row = verdicts_by_id[page_id]
        assert [row.host, row.path, row.rule] == expected_fields
        assert row.verdict == (verdict or ("block" if row.mined_rule else "allow"))
