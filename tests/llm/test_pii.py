"""Test PII and disclosive term detection against a Python reference. All PII is synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from matinee.llm import queries
from matinee.llm.pii import DisclosureSettings, sanitise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import physical_plan, rows


def _extract_digits(value):
    return re.sub("[^0-9]", "", value)


def _is_luhn_valid(value):
    products = (
        int(digit) * (1 + n % 2)
        for n, digit in enumerate(reversed(_extract_digits(value)))
    )
    return sum(sum(divmod(product, 10)) for product in products) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda v: all(int(octet) <= 255 for octet in v.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(_extract_digits(v)) <= 19 and _is_luhn_valid(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(_extract_digits(v)) <= 15),
}


def _find_expected_entities(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _run_sanitiser(spark, texts, *settings):
    results = sorted(
        sanitise(make_documents(spark, texts), *settings).collect(),
        key=lambda r: r.doc[0],
    )
    assert [row.doc.text for row in results] == texts
    spans = [
        [(span.kind, span.start, span.end) for span in row.spans] for row in results
    ]
    return spans, [row.clean_text for row in results]


def test_masks_valid_entities_and_ignores_near_matches(spark):
    cases = {
        "😀 ann@example.org, 10.0.0.255!": "😀 [EMAIL], [IP]!",
        "4111 1111-1111 1111 or +1 (202) 555-0100.": "[CARD] or [PHONE].",
        "\ufeffroot@10.0.0.1\ufeff": "\ufeff[EMAIL]\ufeff",
        "a@b.c_d@e.f": "[EMAIL][EMAIL]",
        **{
            text: text
            for text in [
                "4111 1111 1111 1112, 10.0.0.256, +1 555, a@b",
                *EDGE_CASE_TEXTS,
            ]
        },
    }
    assert _run_sanitiser(spark, list(cases))[1] == list(cases.values())


def test_optimised_patterns_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        *"@@....+- ()_aé😀",
        "1",
        "0",
        "25",
        "007",
        "300",
        "1.2",
        "4111111111111111",
        "x.y",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    spans, _ = _run_sanitiser(spark, texts, DisclosureSettings(min_support=10**6))
    assert spans == list(map(_find_expected_entities, texts))
    assert {kind for doc_spans in spans for kind, *_ in doc_spans} == set(
        REFERENCE_PATTERNS
    )


def test_long_texts_avoid_stack_overflow_and_excessive_backtracking(spark):
    many_emails = " ".join(f"é u{n}@example.org" for n in range(5000))
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + " @",
        "a@" + "b." * 100_000 + "c",
        many_emails,
    ]
    _, cleaned = _run_sanitiser(spark, texts)
    assert cleaned == [texts[0], texts[1], "[EMAIL]", " ".join(["é [EMAIL]"] * 5000)]


def test_generalises_or_redacts_names_that_disclose_an_email(spark):
    pii_texts = [
        f"Marlowe Zyx of the town, m@example.org. {generate_text(n, 40)} zyx"
        for n in range(3)
    ]
    other_texts = [
        f"many of the town {generate_text(n, 40)}" for n in range(3, 200)
    ] + ["Marlowe was here"]
    spans, cleaned = _run_sanitiser(spark, pii_texts + other_texts)
    assert cleaned[:3] == [
        f"ma… [REDACTED] of the town, [EMAIL]. {generate_text(n, 40)} [REDACTED]"
        for n in range(3)
    ]
    assert spans[0][:3] == [
        ("generalised", 0, 7),
        ("removed", 8, 11),
        ("email", 25, 38),
    ]
    assert cleaned[3:] == other_texts


def test_masks_rare_name_contained_in_email_after_single_mention(spark):
    body = generate_text(-1, 100)
    pii_texts = [
        "Ann Marlowe of Zyx <ann.marlowe@example.org>",
        f"I am QUX. {body} qux@example.org",
    ]
    other_texts = [f"Ann has many {generate_text(n, 5)}" for n in range(200)] + [
        "Marlowe was here"
    ]
    _, cleaned = _run_sanitiser(spark, pii_texts + other_texts)
    assert cleaned[:2] == [
        "Ann ma… of Zyx <[EMAIL]>",
        f"I am [REDACTED]. {body} [EMAIL]",
    ]
    assert cleaned[2:] == other_texts


def _find_terms_brute_force(texts, settings):
    def with_stems(words):
        return {*words, *(word[: settings.stem] + "…" for word in words)}

    def extract_names(entity):
        return [word for word in re.findall(r"[^\W_]+", entity) if not word.isdigit()]

    term_doc_freq = Counter()
    entity_doc_freq = Counter()
    cooccurrences = defaultdict(list)
    doc_contexts = []
    for text in texts:
        words, context = list(re.finditer(r"[^\W_]+", text.lower())), defaultdict(set)
        term_doc_freq.update(with_stems([word[0] for word in words]))
        for _, start, end in _find_expected_entities(text):
            window = [
                w
                for w in words
                if start - settings.reach <= w.start() < w.end() <= start
            ]
            window += [
                w for w in words if end <= w.start() < w.end() <= end + settings.reach
            ]
            context[text[start:end].lower()].update(word[0] for word in window)
        entity_doc_freq.update(context.keys())
        for entity, terms in context.items():
            terms.update(extract_names(entity))
            for term in with_stems(terms):
                cooccurrences[entity, term].append(text)
        entity_offsets = {
            pos
            for _, start, end in _find_expected_entities(text)
            for pos in range(start, end)
        }
        doc_contexts.append(
            ([word for word in words if word.start() not in entity_offsets], context)
        )

    def discloses(entity, term):
        shared_texts = cooccurrences[entity, term]
        self_information = math.log((len(texts) + 1) / entity_doc_freq[entity])
        pmi = self_information + math.log(len(shared_texts) / term_doc_freq[term])
        min_support = (
            1 if term in with_stems(extract_names(entity)) else settings.min_support
        )
        return (
            len(set(shared_texts)) >= min_support
            and pmi >= settings.threshold * self_information
        )

    def classify_word(word, context):
        disclosed = [
            entity
            for entity in context
            if word in context[entity] and discloses(entity, word)
        ]
        stem_discloses = any(
            discloses(entity, word[: settings.stem] + "…") for entity in disclosed
        )
        return disclosed and (
            "removed" if stem_discloses or len(word) <= settings.stem else "generalised"
        )

    return [
        [
            (kind, *word.span())
            for word in words
            if (kind := classify_word(word[0], context))
        ]
        for words, context in doc_contexts
    ]


def test_corpus_wide_disclosure_matches_brute_force(spark, no_broadcast):
    rng, texts = random.Random(2), []
    for seed in range(150):
        words = generate_text(seed, 12).split()
        person_id = rng.randrange(12)
        mentions = [
            f"Q{person_id}@x.yz",
            f"q{person_id}@x.yz",
            f"Thea{person_id}",
            f"{person_id}k",
            "wha",
        ]
        for mention in rng.sample(mentions, rng.randrange(5)):
            words.insert(rng.randrange(len(words)), mention)
        texts.append(" ".join(words))
    texts += texts[:20] + [
        f"{name} {name}.7@x.yz" for name in ["Qq", *generate_text(-1, 12).split()]
    ]
    settings = DisclosureSettings(threshold=0.6, min_support=2, reach=30)
    spans, _ = _run_sanitiser(spark, texts, settings)
    term_spans = [
        [span for span in doc_spans if span[0] != "email"] for doc_spans in spans
    ]
    assert term_spans == _find_terms_brute_force(texts, settings)
    assert {kind for doc_spans in term_spans for kind, *_ in doc_spans} == {
        "generalised",
        "removed",
    }


def test_preserves_duplicate_rows_and_null_ids_without_inflating_support(spark):
    docs = make_documents(
        spark, ["Zyx m@example.org"] * 4 + ["other"], ids=[1, 1, None, None, 1]
    )
    actual = rows(sanitise(docs).select("doc.doc_id", "clean_text"))
    assert actual == [(None, "Zyx [EMAIL]")] * 2 + [(1, "Zyx [EMAIL]")] * 2 + [
        (1, "other")
    ]
    assert sanitise(docs.limit(0)).isEmpty()


def test_query_lists_and_hashes_spans_without_python_udfs(spark, sample_dir):
    result = queries.find_personal_data(spark, sample_dir)
    for row, doc in zip(
        rows(result), read_stored_rows(sample_dir, "documents"), strict=True
    ):
        spans = _find_expected_entities(doc["text"])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        digest = hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert row[:6] == (doc["doc_id"], *counts, digest)
        assert set(formatted_spans) <= set(row[6].split(","))
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))
