"""Encode blocks of text as token ids using the Hugging Face ``tokenizers`` library."""

from collections.abc import Callable
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reviewlake.llm.batches import concat_lists, to_list_array, split_words

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MAX_CACHE_BYTES = 12 * 2**20
_WORDS_PER_CALL = 128


@lru_cache(maxsize=1)
def block_encoder(definition: str, by_word: bool) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts as token ids without special tokens. Each worker caches it across tasks.

    ``by_word`` is only correct for a tokenizer that discards whitespace and tokenizes each word independently.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: pa.Array) -> pa.ListArray:
        ids = [
            np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            for text in texts.to_pylist()
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    return _CachingWordEncoder(tokenizer) if by_word else encode_full_texts


class _CachingWordEncoder:
    """Tokenizes each distinct word in a block once and keeps the results in an LRU cache for later blocks."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        ids = self._encode(texts)
        # The worker is reused for other work, and Arrow's pool would otherwise retain several copies' worth of memory.
        pa.default_memory_pool().release_unused()
        return ids

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_counts = split_words(texts.cast(pa.string()))
        dictionary_indices = pc.index_in(self._known["word"], words.dictionary)
        cache_hits = dictionary_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words.dictionary)), cache_hits)
        block_entries = [
            self._known.filter(dictionary_indices.is_valid()),
            self._tokenized(words.dictionary.take(cache_misses)),
        ]
        cache = pa.concat_batches(
            [*block_entries, self._known.filter(dictionary_indices.is_null())]
        )
        self._known = cache[
            : np.searchsorted(
                np.cumsum(pc.binary_length(cache["word"])), _MAX_CACHE_BYTES
            )
        ]
        cache_indices = np.argsort(np.r_[cache_hits, cache_misses])[
            words.indices.to_numpy()
        ]
        return concat_lists(cache["ids"].take(cache_indices), word_counts)

    def _tokenized(self, words: pa.Array) -> pa.RecordBatch:
        """Tokenize words in batches, using token offsets to map each token back to its word."""
        ids, token_counts = [], []
        for word_batch in batched(words.to_pylist(), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                " ".join(word_batch), add_special_tokens=False
            )
            end_offsets = np.cumsum([len(word) + 1 for word in word_batch])
            word_indices = end_offsets.searchsorted(
                [start for start, _ in encoding.offsets], side="right"
            )
            ids += encoding.ids
            token_counts += np.bincount(
                word_indices, minlength=len(word_batch)
            ).tolist()
        return pa.record_batch(
            {
                "word": words,
                "ids": to_list_array(
                    np.array(ids, np.uint32), np.array(token_counts, int)
                ),
            }
        )
