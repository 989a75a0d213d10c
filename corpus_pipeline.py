"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns, including any extra ones. Empty input produces empty
output. Other edge cases are documented on the operators in ``matinee.llm``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import pii
from matinee.llm.decontamination import drop_contaminated
from matinee.llm.language import LanguageIdentifier
from matinee.llm.near_duplicates import drop_near_duplicates
from matinee.llm.queries import packing_layout
from matinee.llm.rows import read_corpus_table
from matinee.runtime import materialize, scratch_space
from matinee.session import session_builder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and filter out unknown languages.

    Documents whose text is null, empty or has no letters are dropped. Documents are not dropped
    just for being unlabelled or multilingual.
    """
    return docs.filter(LanguageIdentifier.train(docs).accepts(F.col("text")))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the words that reveal it, without dropping any documents.

    ``n_chars`` is recomputed when the text changes.
    """
    columns = {name: F.col("doc")[name] for name in docs.columns} | {
        "text": F.col("clean_text")
    }
    if "n_chars" in columns:
        masked_length = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.size("spans") > 0, masked_length).otherwise(
            columns["n_chars"]
        )
    return pii.sanitise(docs).select(
        [value.alias(name) for name, value in columns.items()]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per document chunk."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed layout")
    args = parser.parse_args()
    spark = session_builder().getOrCreate()
    with scratch_space(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
