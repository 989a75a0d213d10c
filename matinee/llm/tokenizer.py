"""Broadcast a public byte-level BPE tokenizer to the executors."""

import json
import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from matinee.llm.kernels.bpe import Encoder

DEFAULT_FILE = "byte_bpe_50k.json"
# Larger batches contain more duplicate words, so fewer words need to be encoded overall.
ENCODE_BATCH_BYTES = 1 << 21


def create_encoder_factory(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Return a factory that tasks call to build an encoder from a ``tokenizers`` JSON file.

    Only the driver reads the file, which defaults to :data:`DEFAULT_FILE` in ``$TOKENIZER_DIR``.
    Special token strings are encoded as ordinary text, so documents cannot inject special tokens.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if not is_byte_level or pre_tokenizer["add_prefix_space"] or config["normalizer"]:
        raise ValueError(
            f"{path} is not a byte-level tokenizer that takes text as it is"
        )
    model = config["model"]
    merged_token_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_token_ids != sorted(merged_token_ids):
        raise ValueError(f"the ids of {path} are not in the order of its merges")
    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)
    return lambda: Encoder(broadcast_json.value)
