"""Tokenize texts by encoding each distinct word once and caching the result.

Subword tokenizers never merge a word with the whitespace that follows it, so a text can be split there and its token
ids are the concatenation of its words' ids. Most words repeat, so each worker keeps their ids in a size-bounded cache.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plenaria.llm.batches import to_binary_array, offsets, segment_sums, to_utf8_buffer

ID_LIST_TYPE = pa.list_(pa.int32())

_WORDS_PER_CALL = 4096


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets in UTF-8 ``data`` where a space or line feed is guaranteed not to follow whitespace."""
    separators = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev1, prev2, prev3 = (
        data.take(separators - distance, mode="clip") for distance in (1, 2, 3)
    )
    # Non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    follows_word = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separators[follows_word]] = True
    return is_boundary


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into words, keeping leading whitespace, and return the words and the word count per text."""
    data, text_offsets = to_utf8_buffer(texts)
    is_boundary = find_safe_boundaries(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets).view(pa.string()), np.diff(
        np.searchsorted(word_offsets, text_offsets)
    )


class WordCache:
    """Text encoder that caches token ids per word and calls ``encode_words`` only for cache misses."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = 64 << 20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"word": pa.string(), "ids": ID_LIST_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, word_counts = pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        lengths = segment_sums(ids_per_word.value_lengths().to_numpy(), word_counts)
        return pa.ListArray.from_arrays(offsets(lengths), ids_per_word.flatten())

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # Use the chunk's words as the build side of the lookup, to avoid building a hash table of the whole cache.
        match_indices = pc.index_in(self._known["word"], value_set=words)
        hits = self._known.filter(match_indices.is_valid())
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(miss_indices), _WORDS_PER_CALL)
        )
        new_ids = pa.chunked_array(
            [self._encode_words(batch) for batch in batches], ID_LIST_TYPE
        )
        new_entries = pa.table({"word": new_words, "ids": new_ids.combine_chunks()})
        working_set = pa.concat_tables([hits, new_entries]).combine_chunks()
        self._known = (
            working_set
            if self._known.nbytes > self._max_bytes
            else pa.concat_tables([self._known, new_entries])
        )
        return (
            working_set["ids"]
            .combine_chunks()
            .take(np.argsort(np.concatenate([hit_indices, miss_indices])))
        )
