"""Language identification using a byte-level recurrent network over the full text."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from matinee.llm.columns import deterministic_uniform, apply_text_kernel, text_or_empty
from matinee.llm.kernels import gru
from matinee.operators.ranking import top_per_group
from matinee.runtime import materialize

UNDETERMINED = "und"
# The network processes hundreds of windows at once, so it uses larger batches than other kernels.
_TEXT_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class TrainingSettings:
    """Network hyperparameters and training sample size.

    The sample has at most ``max_examples`` excerpts of ``excerpt_chars`` characters, split evenly
    across languages. The defaults for ``units`` (per direction) and ``steps`` suit a handful of
    languages; increase them for more.
    """

    max_examples: int = 8000
    excerpt_chars: int = 256
    units: int = 8
    steps: int = 300
    seed: int = 0


def has_letter(text: Column) -> Column:
    return text_or_empty(text).rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier. ``languages`` holds its class labels in alphabetical order."""

    languages: tuple[str, ...]
    network: gru.Network | None

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> "LanguageIdentifier":
        """Train on labelled rows that contain a letter; return an empty model if there are none.

        Sampling depends only on text content, not row order, and duplicates count once.
        """
        labelled_df = docs.select(
            F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
        )
        sample = _sample_excerpts(labelled_df.dropna(subset="lang"), settings)
        if not sample:
            return cls((), None)
        languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
        excerpts = pa.array([row.excerpt for row in sample])
        network = gru.fit(
            excerpts, labels, settings.units, settings.steps, settings.seed
        )
        return cls(tuple(map(str, languages)), network)

    def predict(self, text: Column) -> Column:
        """Predict the language as a struct of ``lang_pred``, ``score`` and ``certainty``.

        ``score`` is the predicted language's mean probability over all bytes, which approximates
        its share of a multilingual text. ``certainty`` is the mean of each byte's top probability;
        it stays near 1 for a mix of known languages but falls towards chance for an unknown script.
        Ties go to the first language. Returns ``und`` with zero scores if the text is null or has
        no letters, or if the model has no languages.
        """
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "certainty": 0.0}
        fallback = F.struct(
            *(F.lit(value).alias(name) for name, value in defaults.items())
        )
        if self.network is None:
            return fallback
        kernel = partial(self.network.pooled, names=pa.array(self.languages))
        schema = "struct<lang_pred: string, score: double, certainty: double>"
        prediction = apply_text_kernel(text, lambda: kernel, schema, _TEXT_BATCH_BYTES)
        return F.when(has_letter(text), prediction).otherwise(fallback)

    def spans(self, text: Column, reach: int = 32) -> Column:
        """Segment the entire text into language spans with ``lang``, ``start`` and ``end``.

        Each character is assigned the most likely language within ``reach`` bytes of it. Returns
        an empty array if the text is null or empty, or if the model has no languages.
        """
        schema = "array<struct<lang: string, start: int, end: int>>"
        if self.network is None:
            return F.array().cast(schema)
        kernel = partial(self.network.runs, names=pa.array(self.languages), reach=reach)
        return apply_text_kernel(text, lambda: kernel, schema)

    def accepts(self, text: Column, min_certainty: float = 0.5) -> Column:
        """Return whether the text is classified as one or more known languages.

        If the model has no languages, any text containing a letter is accepted.
        """
        if self.network is None:
            return has_letter(text)
        return has_letter(text) & (self.predict(text)["certainty"] >= min_certainty)


def _sample_excerpts(labelled_df: DataFrame, settings: TrainingSettings) -> list[Row]:
    """Sample excerpts at random offsets, pre-filtering each language to about twice its quota."""
    text, seed = F.col("text"), F.lit(settings.seed)
    valid_df = labelled_df.filter(has_letter(text))
    lang_counts = valid_df.groupBy("lang").agg(
        F.approx_count_distinct(text).alias("texts")
    )
    top_languages = lang_counts.orderBy(F.desc("texts"), "lang").limit(
        settings.max_examples
    )
    lang_counts = materialize(top_languages, "languages")
    quota = settings.max_examples // max(lang_counts.count(), 1)
    is_sampled = deterministic_uniform(seed, text) * F.col("texts") < 2 * quota
    sampled_df = valid_df.join(F.broadcast(lang_counts), "lang").filter(is_sampled)
    max_offset = F.greatest(F.length(text) - settings.excerpt_chars, F.lit(0))
    excerpt = F.substring(
        text,
        (deterministic_uniform(text, seed) * max_offset).cast("int") + 1,
        settings.excerpt_chars,
    )
    excerpts = sampled_df.select("lang", excerpt.alias("excerpt")).distinct()
    sort_keys = [F.xxhash64(seed, "excerpt"), "excerpt"]
    return sorted(top_per_group(excerpts, "lang", sort_keys, quota).collect())
