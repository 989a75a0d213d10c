"""Test site rules on explicit cases and mined rules against brute force. All sites are fictional."""

import random
import re
from collections import Counter
from itertools import combinations

from matinee.llm import queries
from matinee.llm.association_rules import MiningSettings, find_best_rules, mine_rules
from matinee.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    apply_site_rules,
    classify_urls,
    mine_url_rules,
    weak_labels,
)
from tests.llm.corpus import read_stored_rows, with_conflicting_columns
from tests.support import physical_plan, rows

EXAMPLE_SCHEMA = "id long, tokens array<string>, label string"
LABELLED_URL_SCHEMA = "url string, verdict string"


def _make_pages(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return with_conflicting_columns(pages.coalesce(2))


def test_longest_matching_site_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "x://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?to=http://a.net/": ("example.net", "", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "http://É.org/fr/\n#/": ("É.org", "/fr/\n", "org/fr/", ALLOW),
        "example.net/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = rows(apply_site_rules(_make_pages(spark, cases), queries.SITE_LIST))
    assert [row[2:] for row in actual] == list(cases.values())


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    site_rules = [SiteRule(v, "b", "/xy") for v in (ALLOW, BLOCK)] + [
        SiteRule(ALLOW, "a.b")
    ]
    actual = rows(
        apply_site_rules(_make_pages(spark, ["x://a.b/xy", "x://b/xy"]), site_rules)
    )
    assert [row[4:] for row in actual] == [("a.b/", ALLOW), ("b/xy", BLOCK)]


def _subsets(tokens, sizes):
    return [
        frozenset(subset) for size in sizes for subset in combinations(tokens, size)
    ]


def test_mined_rules_and_best_matches_equal_brute_force(spark, no_broadcast):
    rng, examples = random.Random(1), []
    for example_id in range(200):
        tokens = rng.sample("abcdefghijklmn", rng.randrange(14))
        is_blocked = (
            {"a", "b"} <= set(tokens)
            or {"c", "d", "e"} <= set(tokens)
            or rng.random() < 0.05
        )
        examples.append((example_id, tokens, BLOCK if is_blocked else ALLOW))
    pairs = [
        (itemset, label)
        for _, tokens, label in examples
        for itemset in _subsets(tokens, range(4))
    ]
    itemset_counts = Counter(itemset for itemset, _ in pairs)
    support = Counter(pairs)
    confidence = {
        (itemset, label): count / itemset_counts[itemset]
        for (itemset, label), count in support.items()
    }
    expected = {
        (itemset, label): (support[itemset, label], value)
        for (itemset, label), value in confidence.items()
        if itemset and support[itemset, label] >= 40 and value >= 0.9
        if all(
            confidence[subset, label] < value
            for subset in _subsets(itemset, range(len(itemset)))
        )
    }
    df = spark.createDataFrame(examples, EXAMPLE_SCHEMA).coalesce(2)
    rules = mine_rules(df, MiningSettings(min_support=0.2))
    assert {(frozenset(row[0]), row[1]): row[2:] for row in rules.collect()} == expected
    assert expected[frozenset("ab"), BLOCK][1] == 1.0

    best_metrics = {
        n: (rule.confidence, rule.support)
        for n, rule in find_best_rules(df, rules).collect()
    }
    for example_id, tokens, _ in examples:
        candidate_metrics = [
            metrics[::-1]
            for (itemset, _), metrics in expected.items()
            if itemset <= set(tokens)
        ]
        assert best_metrics.get(example_id) == max(candidate_metrics, default=None)


def test_rules_mined_from_long_urls_generalise_to_unseen_sites(spark):
    query_string = "&".join(f"k{n}=v{n}" for n in range(500))
    paths = {"free/casino": BLOCK, "free/books": ALLOW, "history/casino": ALLOW}
    labelled = [
        (f"x://s{n}.test/{p}?{query_string}", v)
        for n in range(20)
        for p, v in paths.items()
    ]
    labelled += [
        (None, BLOCK),
        ("http://x.test/", None),
        *[("http://y.test/spam", BLOCK)] * 100,
    ]
    mined_rules = mine_url_rules(
        spark.createDataFrame(labelled, LABELLED_URL_SCHEMA).coalesce(2)
    )
    urls = [
        "x://new/Casino-FREE",
        "x://ok/free/casino",
        "x://new/books",
        "x://new/spam",
        None,
    ]
    pages = _make_pages(spark, urls)
    classified = classify_urls(pages.union(pages), [SiteRule(ALLOW, "ok")], mined_rules)
    assert rows(classified.select("page_id", "verdict", "mined_rule"))[::2] == [
        (0, BLOCK, "path:casino & path:free"),
        (1, ALLOW, None),
        (2, ALLOW, "path:books"),
        (3, ALLOW, None),
        (4, ALLOW, None),
    ]


def test_weak_labels_use_whole_word_host_matches_then_site_rules(spark):
    cases = {
        "x://Big-CASINO.example.net/en/": BLOCK,
        "x://alphabet.example.org/history/casino": ALLOW,
        "x://a.example.net/en/": ALLOW,
        "x://a.example.net/es/": BLOCK,
    }
    pages = _make_pages(spark, [*cases, None, "", "casino"])
    assert rows(weak_labels(pages, queries.SITE_LIST)) == sorted(cases.items())
    assert rows(weak_labels(pages, [], [])) == sorted((url, ALLOW) for url in cases)


def test_query_blocks_spam_and_filter_evasion_without_false_positives(spark, tmp_path):
    hosts = [f"site.example.{suffix}" for suffix in ("com", "net", "org")]
    hosts += ["lucky-poker.example.com", "lucky-casino.example.com"]
    crawl_urls = [
        f"x://{h}/{p}/{n}" for h in hosts for p in ("de", "en", "es") for n in range(6)
    ]
    cases = {
        "x://other.example.com/es/a": ALLOW,
        "x://other.example.org/de/b": ALLOW,
        "x://poker.example.org/en/c": BLOCK,
        "x://lucky-dice.example.org/it/d": BLOCK,
        "x://site.example.com/DE/e": BLOCK,
    }
    _make_pages(spark, [*cases, *crawl_urls]).write.parquet(f"{tmp_path}/pages.parquet")
    actual = rows(
        queries.filter_urls(spark, str(tmp_path)).select("page_id", "rule", "verdict")
    )
    assert [row[1:] for row in actual[: len(cases)]] == [
        (None, v) for v in cases.values()
    ]


def test_empty_labels_use_default_verdict_and_empty_input_returns_no_rows(spark):
    mined_rules = mine_url_rules(spark.createDataFrame([], LABELLED_URL_SCHEMA))
    classified = classify_urls(
        _make_pages(spark, ["http://a.test/"]), [], mined_rules, default=BLOCK
    )
    assert rows(classified) == [(0, "a.test", "/", None, BLOCK, None, None)]
    assert classify_urls(_make_pages(spark, []), [], mined_rules).isEmpty()


def test_query_classifies_every_page_without_python_udfs(spark, sample_dir):
    result = queries.filter_urls(spark, sample_dir)
    verdicts = {str(rule): rule.verdict for rule in queries.SITE_LIST}
    for row, page in zip(
        rows(result), read_stored_rows(sample_dir, "pages"), strict=True
    ):
        assert (
            row[0] == page["page_id"]
            and f"://{row[1]}{row[2]}".lower() in page["url"].lower()
        )
        assert row[4] == verdicts.get(row[3], row[4]) and row[4] in (ALLOW, BLOCK)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))
