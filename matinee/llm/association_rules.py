"""Classify token sets with association rules (Liu, Hsu and Ma, 1998), using only Spark built-ins."""

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import lookup
from matinee.runtime import materialize

# Long transactions are split into chunks of this many tokens; see _build_baskets.
_CHUNK_SIZE = 3
# Prefix that identifies the label item in a transaction; no token may start with it.
_LABEL_MARKER = "\0"


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for association rule mining.

    A rule has at most ``max_tokens`` tokens. The examples with both its tokens and its label must
    number at least ``min_examples``, and make up at least ``min_support`` of all examples and
    ``min_confidence`` of the examples with its tokens.
    """

    min_support: float = 0.01
    min_examples: int = 5
    min_confidence: float = 0.9
    max_tokens: int = 3


def mine_rules(
    examples: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine rules as rows of ``tokens`` (rarest first), ``label``, ``support`` and ``confidence``.

    ``examples`` must have a unique ``id``, distinct ``tokens`` and a string ``label``, all
    non-null. FP-growth finds the frequent itemsets, which are then counted over all examples. A
    rule is pruned unless it has higher confidence than every proper subset of its tokens, including
    the empty set. Tokens that always co-occur are represented by the first in sort order.
    """
    examples = materialize(examples.select("id", "tokens", "label"), "examples")
    num_examples = examples.count()
    min_count = max(
        math.ceil(settings.min_support * num_examples), settings.min_examples
    )
    itemsets = _find_frequent_itemsets(examples, min_count, settings.max_tokens)
    # The empty itemset matches every example, which gives each label's base rate.
    matches = _match_rules(examples, materialize(itemsets, "combinations"))
    matches = matches.select("rule.tokens", "label").union(
        examples.select(F.array(), "label")
    )
    counts = materialize(matches.groupBy("tokens", "label").count(), "rule-counts")
    totals = counts.groupBy("tokens").agg(F.sum("count").alias("total"))
    rules = counts.join(totals, "tokens").selectExpr(
        "tokens", "label", "count AS support", "count / total AS confidence"
    )
    is_strong = (F.col("support") >= min_count) & (
        F.col("confidence") >= settings.min_confidence
    )
    return materialize(_drop_redundant_rules(rules.filter(is_strong), rules), "rules")


def _find_frequent_itemsets(
    examples: DataFrame, least: int, max_tokens: int
) -> DataFrame:
    """Find all sets of up to ``max_tokens`` tokens that occur with one label ``least`` or more times.

    The result may include false positives.
    """
    occurrences = examples.select("id", "label", F.explode("tokens").alias("token"))
    frequent_tokens = (
        occurrences.groupBy("token")
        .agg(F.count("*").alias("uses"), F.bit_xor(F.xxhash64("id")).alias("users"))
        .filter(F.col("uses") >= least)
        .groupBy("uses", "users")
        .agg(F.xxhash64(F.min("token")).alias("code"))
    )
    frequent_tokens = materialize(
        frequent_tokens.select("code", "uses"), "frequent-tokens"
    )
    frequent_occurrences = lookup(
        occurrences.withColumn("code", F.xxhash64("token")), frequent_tokens, "code"
    )
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("uses", "token")))[
        "token"
    ]
    transactions = frequent_occurrences.groupBy("id", "label").agg(
        tokens_by_frequency.alias("tokens")
    )
    baskets = transactions.select(
        "label", F.explode(_build_baskets(F.col("tokens"), max_tokens)).alias("some")
    )
    items = F.array_append("some", F.concat(F.lit(_LABEL_MARKER), "label")).alias(
        "items"
    )
    baskets = materialize(baskets.select(items), "baskets")

    min_support = min((least - 0.5) / max(baskets.count(), 1), 1.0)
    num_partitions = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    tokens = F.sort_array(
        F.filter("items", lambda item: ~item.startswith(_LABEL_MARKER))
    )
    labelled = itemsets.filter(
        (F.size(tokens) < F.size("items")) & F.size(tokens).between(1, max_tokens)
    )
    itemset_tokens = (
        labelled.select(tokens.alias("set"))
        .distinct()
        .withColumn("token", F.explode("set"))
    )
    itemset_tokens = materialize(
        itemset_tokens.withColumn("code", F.xxhash64("token")), "itemsets"
    )
    ordered = (
        lookup(itemset_tokens, frequent_tokens, "code")
        .groupBy("set")
        .agg(tokens_by_frequency.alias("tokens"))
    )
    return ordered.select("tokens")


def _build_baskets(tokens: Column, max_tokens: int) -> Column:
    """Build short baskets such that any ``max_tokens`` of ``tokens`` co-occur in at least one.

    FP-growth enumerates every frequent subset, so 40 tokens shared by many examples would produce
    2 ** 40 itemsets. To avoid this, a long transaction is replaced by all unions of ``max_tokens``
    of its chunks. That can only increase counts, so no itemset is lost.
    """
    last_chunk = (
        F.greatest(F.ceil(F.size(tokens) / _CHUNK_SIZE).cast("int"), F.lit(max_tokens))
        - 1
    )

    def extend_combinations(combinations: Column, step: Column) -> Column:
        def append_next_chunk(combination: Column) -> Column:
            chunks = F.sequence(
                F.element_at(combination, -1) + 1, last_chunk - max_tokens + step
            )
            return F.transform(chunks, lambda chunk: F.array_append(combination, chunk))

        return F.flatten(F.transform(combinations, append_next_chunk))

    def concat_chunks(combination: Column) -> Column:
        chunks = F.slice(combination, 2, max_tokens)
        return F.flatten(
            F.transform(
                chunks, lambda n: F.slice(tokens, n * _CHUNK_SIZE + 1, _CHUNK_SIZE)
            )
        )

    initial = F.array(F.array(F.lit(-1))).cast("array<array<int>>")
    steps = F.sequence(F.lit(1), F.lit(max_tokens))
    return F.transform(F.aggregate(steps, initial, extend_combinations), concat_chunks)


def _drop_redundant_rules(strong_rules: DataFrame, all_rules: DataFrame) -> DataFrame:
    masks = F.sequence(F.lit(0), F.expr("shiftleft(1, size(tokens)) - 2"))
    subsets = F.transform(
        masks, lambda m: F.filter("tokens", lambda _, n: F.bit_get(m, n) == 1)
    )
    subset_rules = all_rules.selectExpr(
        "tokens AS part", "label", "confidence AS part_confidence"
    )
    return (
        strong_rules.withColumn("part", F.explode(subsets))
        .join(subset_rules, ["part", "label"])
        .groupBy(strong_rules.columns)
        .agg(F.max("part_confidence").alias("best_part"))
        .filter("confidence > best_part")
        .drop("best_part")
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``df`` to every ``rule`` whose tokens it contains.

    The inverted index keys each rule by its rarest token only, so a row is checked against few
    rules, and against each at most once.
    """
    index = rules.groupBy(F.xxhash64(F.col("tokens")[0]).alias("code"))
    index = materialize(
        index.agg(F.collect_list(F.struct("*")).alias("listed")), "rule-index"
    )
    probes = df.withColumn(
        "code", F.explode(F.transform("tokens", lambda t: F.xxhash64(t)))
    )

    def matches_rule(rule: Column) -> Column:
        return F.forall(rule["tokens"], lambda token: F.array_contains("tokens", token))

    candidates = lookup(probes, index, "code")
    return candidates.select(
        *df.columns, F.explode(F.filter("listed", matches_rule)).alias("rule")
    )


def find_best_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` for each ``id`` whose ``tokens`` match at least one rule.

    Rules are ranked by highest confidence, then highest support, fewest tokens and token order.
    """
    sort_key = F.expr(
        "struct(-rule.confidence, -rule.support, size(rule.tokens), rule)"
    )
    matches = _match_rules(df.select("id", "tokens"), rules)
    return matches.groupBy("id").agg(F.min(sort_key)["rule"].alias("rule"))
