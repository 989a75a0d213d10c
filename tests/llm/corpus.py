"""Small test corpora. All text, people, numbers and credentials are synthetic."""

import os
import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "key",
        "doc",
        "spans",
        "entities",
        "clean_text",
        "fingerprint",
        "group",
        "first",
        "count",
    ),
    *(
        "words",
        "lines",
        "n_words",
        "kept",
        "rule",
        "verdict",
        "host",
        "id",
        "tokens",
        "label",
    ),
    *(
        "piece",
        "length",
        "position",
        "offset",
        "lot",
        "texts",
        "payload",
        "short",
        "_salt",
        "a.b",
    ),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "x",
    "?!",
    "\ufeffé😀 İß\u00a0\u2028中文",
    "\0",
]
_SYLLABLES = {
    "en": ["th", "er", "ing", "wh", "ed", "sh", "ou", "nd"],
    "fi": ["kka", "ää", "yy", "lli", "uu", "ssa", "jo", "vi"],
    "ru": ["ст", "ова", "ни", "жи", "ый", "пр", "ко", "ще"],
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))
    syllables = _SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build a two-partition DataFrame of ``doc_id``, ``text`` and columns with colliding names."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(2))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


@cache
def _build_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(text: str | None) -> list[int]:
    """Return reference token ids by encoding the full text in one ``tokenizers`` call."""
    return _build_tokenizer().encode(text or "", add_special_tokens=False).ids
