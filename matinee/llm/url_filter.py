"""Allow or block pages by URL, using explicit site rules and falling back to mined rules.

This module uses only built-in DataFrame functions and Spark's FP-growth.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.association_rules import MiningSettings, find_best_rules, mine_rules
from matinee.llm.columns import text_or_empty
from matinee.operators.joins import lookup
from matinee.runtime import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
# Hostname keywords of gambling, adult, pharmacy spam and piracy sites.
SPAM_WORDS = (
    *("bet", "bets", "betting", "casino", "jackpot", "poker", "roulette", "slots"),
    *("escort", "porn", "xxx"),
    *("cialis", "pills", "viagra"),
    *("keygen", "torrent", "warez"),
)


@dataclass(frozen=True)
class SiteRule:
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Split a URL into its ASCII-lowercased host, path and query.

    All three are empty if the URL is null or has no ``://``.
    """
    url_text = text_or_empty(url)
    host, path, query = (
        F.regexp_extract(url_text, _HOST_PATH_QUERY, group) for group in (1, 2, 3)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path, query


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct lowercase words, prefixed with ``host:``, ``path:`` or ``query:``."""

    def tokenize_component(prefix: str, component: Column) -> Column:
        words = F.regexp_extract_all(F.lower(component), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(*map(tokenize_component, ("host", "path", "query"), split_url(url)))
    )


def apply_site_rules(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path`` and the matching ``rule`` and ``verdict``.

    ``rule`` and ``verdict`` are null if no rule matches. The longest rule takes precedence. Ties
    are broken by the longer host, then in favour of blocking.
    """
    url = F.col(url_col)
    host = F.col("host")
    path = F.col("path")
    parsed = pages.select(id_col, url, *split_url(url)[:2]).toDF(
        "page_id", "url", "host", "path"
    )

    def add_when_clause(case_expr: Column, rule: SiteRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return case_expr.when(is_match, F.lit([str(rule), rule.verdict]))

    sorted_rules = sorted(
        site_rules, key=lambda r: (-len(str(r)), -len(r.host), r.verdict != BLOCK)
    )
    best_match = reduce(
        add_when_clause, sorted_rules, F.when(F.lit(False), F.lit(["", ""]))
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def weak_labels(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    spam_words: Sequence[str] = SPAM_WORDS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Generate a weak training label (``verdict``) for each ``url`` in an unlabelled crawl.

    Hosts containing one of the ``spam_words`` are blocked. Other pages get their site rule's
    verdict, or are allowed by default. Without these default labels, a site list whose only
    ``.com`` entry is a block rule would lead to mined rules that block all of ``.com``. Null URLs
    and URLs without a host are dropped.
    """
    spam_tokens = F.lit([f"host:{word.lower()}" for word in spam_words]).cast(
        "array<string>"
    )
    spam_verdict = F.when(
        F.arrays_overlap(url_tokens(F.col("url")), spam_tokens), BLOCK
    )
    site_verdicts = apply_site_rules(pages, site_rules, id_col, url_col).filter(
        "host != ''"
    )
    return site_verdicts.select(
        "url", F.coalesce(spam_verdict, "verdict", F.lit(ALLOW)).alias("verdict")
    )


def mine_url_rules(
    labelled_urls: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine association rules from rows of ``url`` and ``verdict``.

    The rows should be representative of the crawl. Rows with a null in either column are dropped
    and the rest are deduplicated. Empty input produces no rules.
    """
    examples = (
        labelled_urls.select("url", F.col("verdict").alias("label")).dropna().distinct()
    )
    columns = {"id": F.xxhash64("url", "label"), "tokens": url_tokens(F.col("url"))}
    return mine_rules(examples.withColumns(columns), settings)


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    mined_rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Assign each page a ``verdict`` from its site ``rule``, else ``mined_rule``, else ``default``.

    A URL that is null or has no ``://`` has an empty host and path and gets the default. Each input
    row produces one output row, regardless of its id. Empty input returns an empty DataFrame.
    """
    site_verdicts = apply_site_rules(pages, site_rules, id_col, url_col).withColumn(
        "id", F.xxhash64("url")
    )
    site_verdicts = materialize(site_verdicts, "listed-verdicts")
    unmatched = site_verdicts.filter("rule IS NULL").select(
        "id", url_tokens(F.col("url")).alias("tokens")
    )
    mined_verdicts = materialize(
        find_best_rules(unmatched, mined_rules).toDF("id", "mined"), "mined-verdicts"
    )
    return lookup(site_verdicts, mined_verdicts, "id", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "mined.label", F.lit(default)).alias("verdict"),
        F.array_join(F.sort_array("mined.tokens"), " & ").alias("mined_rule"),
        "mined.confidence",
    )
