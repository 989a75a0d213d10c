"""Find, summarise and replace text spans using only built-in functions.

No expression in this module takes time quadratic in the text length or the number of spans.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matinee.llm.columns import bind, prefix_scan

# Byte order mark (BOM) prepended to each slice, so that decoding does not strip a leading U+FEFF
# that belongs to the text.
_UTF32_MARK = b"\x00\x00\xfe\xff"


def matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for the leftmost non-overlapping regex matches.

    Matches are assumed to be non-empty.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        end_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(prefix_scan(end_deltas, operator.add), values, build_span)

    def build_span(end: Column, value: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def with_excerpts(
    text: Column, build_expr: Callable[[Callable[..., Column]], Column]
) -> Column:
    """Call ``build_expr`` with a function that slices ``text`` by ``start`` and optional ``end``.

    Unlike ``substring``, the function does not scan from the start of the text on every call.
    """

    def build_from_utf32(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column | None = None) -> Column:
            num_bytes = F.length(utf32_bytes) if end is None else 4 * (end - start)
            byte_slice = F.substring(utf32_bytes, 4 * start + 1, num_bytes)
            return F.decode(F.concat(F.lit(_UTF32_MARK), byte_slice), "UTF-32")

        return build_expr(slice_text)

    return bind(F.encode(text, "UTF-32"), build_from_utf32)


def resolve_overlapping_spans(spans: Column) -> Column:
    """Convert spans that have a ``replacement`` and are sorted by start into non-overlapping edits.

    A span fully covered by earlier spans is dropped. A partially covered span is trimmed to start
    where they end.
    """

    def trim_overlaps(sorted_spans: Column) -> Column:
        max_prev_ends = F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), 0)
        return F.filter(
            F.zip_with(sorted_spans, max_prev_ends, build_edit),
            lambda e: e["start"] < e["end"],
        )

    def build_edit(span: Column, max_prev_end: Column) -> Column:
        return F.struct(
            F.greatest(span["start"], max_prev_end).alias("start"),
            span["end"].alias("end"),
            span["replacement"].alias("replacement"),
        )

    return bind(spans, trim_overlaps)


def rewrite_text(text: Column, edits: Column) -> Column:
    """Apply ``edits`` to ``text``. The edits must be sorted and non-overlapping."""

    def assemble_text(
        sorted_edits: Column, slice_text: Callable[..., Column]
    ) -> Column:
        def build_segment(edit: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(sorted_edits, index - 1)["end"], F.lit(0))
            return F.concat(slice_text(prev_end, edit["start"]), edit["replacement"])

        tail = slice_text(F.element_at(sorted_edits, -1)["end"])
        return F.concat(
            F.array_join(F.transform(sorted_edits, build_segment), ""), tail
        )

    def apply_edits(sorted_edits: Column) -> Column:
        edited_text = with_excerpts(
            text, lambda slice_text: assemble_text(sorted_edits, slice_text)
        )
        return F.when(F.size(sorted_edits) > 0, edited_text).otherwise(text)

    return bind(edits, apply_edits)


def span_summary(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return audit columns that summarise ``spans`` without exposing the matched text.

    The columns are an ``n_<kind>`` count for each of ``kinds``, ``base_sha256`` (the SHA-256 of the
    serialized spans of those kinds) and ``spans`` (all spans, serialized). Spans are serialized as
    comma-separated ``kind:start:end`` entries.
    """

    def serialize(selected_spans: Column) -> Column:
        entries = F.transform(
            selected_spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*selected_kinds))

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(serialize(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]
