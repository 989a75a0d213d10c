"""Redact personally identifiable information (PII) and the terms that could re-identify it.

Regexes detect the *protected entities*: email addresses, IP addresses, card and phone numbers.
Masking these is not enough if a nearby term, such as the owner's name, occurs almost exclusively
with them. Following Sánchez and Batet ("C-sanitized", 2016), the *disclosure risk* of a term ``t``
for an entity ``c`` is

    PMI(c; t) / IC(c)  =  log(N n(c, t) / (n(c) n(t))) / log(N / n(c))

where ``n`` is the document frequency over the whole corpus and ``N`` is the number of documents
plus one. The risk is 0 for a term that is independent of ``c`` and 1 for one that implies it.

This module uses only built-in DataFrame functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.columns import bind, prefix_scan, text_or_empty, total
from matinee.llm.rows import row_key
from matinee.llm.spans import (
    resolve_overlapping_spans,
    matches,
    rewrite_text,
    with_excerpts,
)
from matinee.operators.joins import lookup, lookup_all
from matinee.runtime import materialize, run_concurrently

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, replacement: string>>"
)
REDACTION_PLACEHOLDER = "[REDACTED]"
_NAME_WEIGHT = 3


@dataclass(frozen=True)
class DisclosureSettings:
    """Thresholds that determine when a term discloses an entity.

    A term co-occurs with an entity in a document if it is within ``reach`` characters of it. The
    term is sanitised if it co-occurs in at least ``min_support`` distinct texts and its disclosure
    risk is at least ``threshold``. It is generalised to its first ``stem`` characters if the risk
    of that prefix is below the threshold, and redacted otherwise.

    A word inside the entity, such as a surname in an email address, also co-occurs with it. This is
    not coincidental, so each such text has a weight of three, which meets the default
    ``min_support``. Common words still fall below the threshold.
    """

    threshold: float = 0.8
    min_support: int = 3
    reach: int = 80
    stem: int = 2


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, "[.]"), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    luhn_sum = total(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit)
    )
    return F.when(F.length(_extract_digits(value)).between(12, 19), luhn_sum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class _EntityKind:
    """An entity type. Every match contains one of ``marks``; ``canonical`` normalises its value."""

    pattern: str
    marks: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time
# linear and stack depth constant.
_KINDS = {
    "email": _EntityKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        F.isnotnull,
        F.lower,
    ),
    "ip": _EntityKind(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "0123456789", _is_ip, F.lower
    ),
    "card": _EntityKind(
        r"[0-9](?:[ -]?[0-9])++", "0123456789", _is_card, _extract_digits
    ),
    "phone": _EntityKind(r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone, _extract_digits),
}
ENTITY_KINDS = tuple(_KINDS)


def entity_spans(text: Column) -> Column:
    """Return entity spans sorted by ``start``, then kind. Spans of different kinds may overlap."""

    def find_spans_of_kind(full_text: Column, rank: int, kind_name: str) -> Column:
        kind = _KINDS[kind_name]
        valid_matches = F.filter(
            matches(full_text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )
        spans = F.transform(
            valid_matches,
            lambda match: _span(match, rank, kind_name, f"[{kind_name.upper()}]"),
        )
        has_marker = F.exists(
            F.lit(list(kind.marks)), lambda marker: full_text.contains(marker)
        )
        return F.when(has_marker, spans).otherwise(F.array().cast(_SPANS_SCHEMA))

    def find_all_spans(full_text: Column) -> Column:
        return F.sort_array(
            F.concat(
                *(find_spans_of_kind(full_text, *kind) for kind in enumerate(_KINDS))
            )
        )

    return bind(text_or_empty(text), find_all_spans)


def _span(
    match: Column, rank: int, kind: str | Column, replacement: str | Column
) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        F.lit(replacement).alias("replacement"),
    )


def sanitise(
    docs: DataFrame,
    settings: DisclosureSettings = DisclosureSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Redact PII, returning each input row as a ``doc`` struct with ``spans`` and ``clean_text``.

    The spans cover the entities and the disclosing terms (kind ``generalised`` or ``removed``). A
    term that discloses a nearby entity is sanitised throughout that document. Documents without
    entities are left unchanged and are never shuffled.

    Null and empty texts have no spans and are returned unchanged. Duplicate rows each produce an
    output row but do not add support. Ids may be null or duplicated. Empty input returns an empty
    DataFrame.
    """
    text = F.col(text_col)
    keyed_docs = docs.select(
        F.struct("*").alias("doc"),
        row_key(F.col(id_col), text).alias("key"),
        text.alias("text"),
    )
    # Emit the spans from a generator (explode) so that the filters do not recompute them.
    keyed_docs = keyed_docs.withColumn(
        "entities", F.explode(F.array(entity_spans(F.col("text"))))
    )
    pii_docs = keyed_docs.filter("size(entities) > 0")
    clean_docs = keyed_docs.filter("size(entities) = 0")

    terms = _terms_to_sanitise(docs.select(text.alias("text")), pii_docs, settings)
    spans = _with_term_spans(F.col("text"), F.col("entities"), F.col("replacements"))
    annotated_docs = pii_docs.join(terms, "key", "left").withColumn(
        "spans", F.explode(F.array(spans))
    )
    clean_text = rewrite_text(F.col("text"), resolve_overlapping_spans(F.col("spans")))
    redacted_docs = annotated_docs.select(
        "doc", "spans", clean_text.alias("clean_text")
    )
    return redacted_docs.union(clean_docs.select("doc", "entities", "text"))


def _terms_to_sanitise(
    texts: DataFrame, pii_docs: DataFrame, settings: DisclosureSettings
) -> DataFrame:
    """Return a ``replacements`` map for each document ``key`` that has disclosing terms."""
    contexts, frequencies, num_docs = run_concurrently(
        texts.sparkSession,
        [
            lambda: materialize(
                _extract_entity_contexts(pii_docs, settings), "entity-contexts"
            ),
            lambda: materialize(_term_frequencies(texts, settings), "term-frequencies"),
            texts.count,
        ],
    )
    disclosing_pairs = materialize(
        _find_disclosing_pairs(contexts, frequencies, num_docs, settings), "disclosing"
    )

    def hash_pair(term: Column) -> Column:
        return F.xxhash64("entity", F.xxhash64(term))

    word = F.col("word")
    stem = _generalise_term(F.col("word"), settings)
    context_terms = contexts.select("key", "entity", F.explode("terms").alias("word"))
    context_terms = context_terms.withColumns(
        {"pair": hash_pair(word), "stem_pair": hash_pair(stem)}
    )
    disclosing_terms = materialize(
        lookup(context_terms, disclosing_pairs, "pair"), "risky-terms"
    )
    disclosing_stems = disclosing_pairs.selectExpr(
        "pair AS stem_pair", "true AS stem_discloses"
    )
    stem_is_safe = F.col("stem_discloses").isNull() & (F.length(word) > settings.stem)
    term_replacements = (
        lookup(disclosing_terms, disclosing_stems, "stem_pair", "left")
        .groupBy("key", "word")
        .agg(
            F.when(F.every(stem_is_safe), stem)
            .otherwise(REDACTION_PLACEHOLDER)
            .alias("replacement")
        )
    )
    replacement_map = F.map_from_entries(
        F.collect_list(F.struct("word", "replacement"))
    )
    return materialize(
        term_replacements.groupBy("key").agg(replacement_map.alias("replacements")),
        "terms",
    )


def _extract_terms(text: Column) -> Column:
    words = F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)
    return F.array_distinct(F.transform(words, lambda word: F.lower(word)))


def _generalise_term(term: Column, settings: DisclosureSettings) -> Column:
    return F.concat(F.substring(term, 1, settings.stem), F.lit("…"))


def _term_hashes(terms: Column, settings: DisclosureSettings) -> Column:
    """Return the hashes of already distinct ``terms`` and of their deduplicated generalisations."""

    def hash_words_and_stems(words: Column) -> Column:
        stem_hashes = F.transform(
            words, lambda word: F.xxhash64(_generalise_term(word, settings))
        )
        return F.concat(
            F.transform(words, lambda word: F.xxhash64(word)),
            F.array_distinct(stem_hashes),
        )

    return bind(terms, hash_words_and_stems)


def _term_frequencies(texts: DataFrame, settings: DisclosureSettings) -> DataFrame:
    terms = texts.select(
        F.explode(_term_hashes(_extract_terms(F.col("text")), settings)).alias("term")
    )
    return terms.groupBy("term").agg(F.count("*").alias("with_term"))


def _extract_entity_contexts(
    pii_docs: DataFrame, settings: DisclosureSettings
) -> DataFrame:
    """Return the context ``terms`` and row count (``copies``) per document ``key`` and ``entity``.

    ``terms`` includes ``names``, the terms inside the entity itself that contain a letter.
    """

    def extract_mentions(slice_text: Callable[..., Column]) -> Column:
        def build_mention(span: Column) -> Column:
            # Read one character past ``reach`` to detect whether the outermost word is truncated.
            window_size = settings.reach + 1
            before = slice_text(
                F.greatest(span["start"] - window_size, F.lit(0)), span["start"]
            )
            after = slice_text(span["end"], span["end"] + window_size)
            context = F.concat_ws(
                " ", F.lpad(before, window_size, " "), F.rpad(after, window_size, " ")
            )
            whole_words = F.regexp_replace(
                context, rf"^{_TERM_PATTERN}|{_TERM_PATTERN}+\z", ""
            )
            value = slice_text(span["start"], span["end"])
            return F.struct(
                _hash_entity(span["kind"], value).alias("entity"),
                span["start"].alias("start"),
                _extract_terms(whole_words).alias("terms"),
                F.filter(
                    _extract_terms(value), lambda term: term.rlike(r"\p{L}")
                ).alias("names"),
            )

        return F.transform("entities", build_mention)

    def collect_distinct_terms(column: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(column)))

    mentions = pii_docs.select(
        "key", F.inline(with_excerpts(F.col("text"), extract_mentions))
    )
    distinct_mentions = mentions.groupBy(
        "key", "entity", "start", "terms", "names"
    ).count()
    return distinct_mentions.groupBy("key", "entity").agg(
        F.array_union(
            collect_distinct_terms("terms"), collect_distinct_terms("names")
        ).alias("terms"),
        collect_distinct_terms("names").alias("names"),
        F.max("count").alias("copies"),
    )


def _hash_entity(kind_name: Column, value: Column) -> Column:
    canonical_values = (
        F.when(kind_name == name, kind.canonical(value))
        for name, kind in _KINDS.items()
    )
    return F.xxhash64(kind_name, F.coalesce(*canonical_values))


def _find_disclosing_pairs(
    contexts: DataFrame,
    frequencies: DataFrame,
    num_docs: int,
    settings: DisclosureSettings,
) -> DataFrame:
    """Return a ``pair`` hash for each entity and each term or generalised term that discloses it."""
    context_terms = contexts.withColumn("names", _term_hashes(F.col("names"), settings))
    context_terms = context_terms.withColumn(
        "term", F.explode(_term_hashes(F.col("terms"), settings))
    )
    pairs = context_terms.groupBy("entity", "term").agg(
        F.sum("copies").alias("together"),
        F.countDistinct("key.text_hash").alias("support"),
        F.bool_or(F.array_contains("names", F.col("term"))).alias("is_name"),
    )
    weight = F.when(F.col("is_name"), _NAME_WEIGHT).otherwise(1)
    has_min_support = weight * F.col("support") >= settings.min_support
    pairs = materialize(pairs.filter(has_min_support), "co-occurrences")
    entity_counts = contexts.groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    pair_counts = lookup_all(pairs, {"entity": entity_counts, "term": frequencies})
    information_content = F.log((num_docs + 1) / F.col("with_entity"))
    pmi = information_content + F.log(F.col("together") / F.col("with_term"))
    disclosing_pairs = pair_counts.filter(
        pmi >= settings.threshold * information_content
    )
    return disclosing_pairs.select(F.xxhash64("entity", "term").alias("pair"))


def _with_term_spans(text: Column, entities: Column, replacements: Column) -> Column:
    """Extend ``entities`` with each occurrence of a ``replacements`` term that no entity covers."""
    term_rank = len(_KINDS)

    def to_term_span(match: Column) -> Column:
        def build_span(replacement: Column) -> Column:
            kind = F.when(replacement == REDACTION_PLACEHOLDER, "removed").otherwise(
                "generalised"
            )
            return F.when(
                replacement.isNotNull(), _span(match, term_rank, kind, replacement)
            )

        return bind(replacements[F.lower(match["value"])], build_span)

    def drop_covered_terms(sorted_spans: Column) -> Column:
        def null_if_covered_term(span: Column, max_prev_end: Column) -> Column:
            return F.when(
                (span["rank"] < term_rank) | (span["end"] > max_prev_end), span
            )

        max_prev_ends = F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), 0)
        return F.array_compact(
            F.zip_with(sorted_spans, max_prev_ends, null_if_covered_term)
        )

    term_spans = F.array_compact(
        F.transform(matches(text, _TERM_PATTERN), to_term_span)
    )
    combined_spans = bind(
        F.sort_array(F.concat(entities, term_spans)), drop_covered_terms
    )
    return F.when(replacements.isNull(), entities).otherwise(combined_spans)
