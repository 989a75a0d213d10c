"""Byte-level BPE that encodes each distinct segment in a batch of texts only once.

A *segment* starts at a space or newline that follows a non-whitespace character. The byte-level
pre-tokenizer always starts a new pre-token there and never looks across the boundary, so a text's
token ids are exactly the concatenated ids of its segments. A typical segment is one word.
"""

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from matinee.llm.kernels.texts import sizes_to_offsets, to_utf8_bytes

# The regex used by the byte-level pre-tokenizer.
_PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A byte-level vocabulary maps these bytes to themselves, and all others to U+0100 onwards.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_LONG_SEGMENT = 1000
# UTF-8 lead bytes of non-ASCII whitespace: U+0085 and U+00A0; U+1680 to U+3000.
_TWO_BYTE_WHITESPACE_LEAD = 0xC2
_THREE_BYTE_WHITESPACE_LEADS = (0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class Segments:
    """A batch's segments and their token ids; ``bounds`` holds each text's segment offset."""

    bounds: np.ndarray
    strings: pa.Array
    ids: pa.Array

    def characters(self) -> np.ndarray:
        return pc.utf8_length(self.strings).to_numpy()

    def tokens(self) -> np.ndarray:
        return self.ids.value_lengths().to_numpy()

    def joined_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        return (
            self.ids.flatten().to_numpy(),
            sizes_to_offsets(self.tokens())[self.bounds],
        )


class Encoder:
    """Encodes text with a tokenizer loaded from a ``tokenizers`` JSON ``definition``.

    Segments are encoded with ``tiktoken``, which applies the same merges in a quarter of the time.
    Very long segments overflow its regex engine, so they fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _for_long(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _for_short(self) -> tiktoken.Encoding:
        non_printable = sorted(set(range(256)).difference(_VISIBLE_BYTES))
        char_to_byte = dict(enumerate(non_printable, start=256))
        vocab = json.loads(self._definition)["model"]["vocab"]
        ranks = {
            token.translate(char_to_byte).encode("latin-1"): n
            for token, n in vocab.items()
        }
        return tiktoken.Encoding(
            "", pat_str=_PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: pa.Array) -> Segments:
        data, offsets = to_utf8_bytes(texts)
        cuts = _segment_bounds(data, offsets)
        strings = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, *map(pa.py_buffer, (cuts, data))
        )
        dict_encoded = strings.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(
            map(self._ids, distinct), pa.large_list(pa.uint32()), size=len(distinct)
        )
        return Segments(
            np.searchsorted(cuts, offsets), strings, ids.take(dict_encoded.indices)
        )

    def _ids(self, segment: str) -> list[int]:
        if len(segment) < _LONG_SEGMENT:
            return self._for_short.encode_ordinary(segment)
        return self._for_long.encode(segment, add_special_tokens=False).ids


def _segment_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    candidates = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data.take(candidates - n, mode="clip") for n in (1, 2, 3))
    maybe_space = (prev2 == _TWO_BYTE_WHITESPACE_LEAD) | np.isin(
        prev3, _THREE_BYTE_WHITESPACE_LEADS
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[(prev1 > ord(" ")) & ~((prev1 > 0x7F) & maybe_space)]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
