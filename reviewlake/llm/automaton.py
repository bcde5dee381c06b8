"""An n-gram backoff automaton, restricted to the part reachable from one block of texts (Allauzen, Mohri and Roark, 2003)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from reviewlake.llm.batches import split_words, to_utf8_bytes

ROOT, START, END, FIRST_WORD = range(4)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TOKENS_PER_LANE = 128


@dataclass(frozen=True)
class NGrams:
    """A trie of the distinct n-grams in a block, with IDs ordered by length, then ``context``, then last ``word``.

    A unigram's ID is its token ID. ``suffix`` is the n-gram without its first token, and ``uses`` is its count in the
    block's training texts. ``keys`` are hashes that identify an n-gram across blocks; a key is odd if and only if it is
    a predictable unigram. ``tokens`` concatenates all texts, each wrapped in START and END, at the offsets in ``starts``.
    """

    tokens: np.ndarray
    starts: np.ndarray
    levels: list[slice]
    context: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    keys: np.ndarray
    uses: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_training: np.ndarray, order: int) -> "NGrams":
        words, counts = split_words(pc.ascii_lower(texts))
        # Release the memory used for splitting, which Arrow would otherwise hold while the arrays below are allocated.
        pa.default_memory_pool().release_unused()
        ends = np.cumsum(counts)
        boundary_markers = np.column_stack([ends - counts, ends]).ravel(), np.tile(
            [START, END], len(texts)
        )
        tokens = np.insert(words.indices.to_numpy() + FIRST_WORD, *boundary_markers)
        training_mask = np.repeat(is_training, counts + 2)

        # Words never contain spaces, so the sentinels for ROOT, START and END cannot collide with a word.
        keys = (
            np.fromiter(
                map(
                    xxhash.xxh3_64_intdigest,
                    [b" ", b" ^", b" $", *to_utf8_bytes(words.dictionary)],
                ),
                np.uint64,
            )
            | 1
        )
        keys[:END] -= 1
        vocab_size = len(keys)
        root_ids = np.full(vocab_size, ROOT, np.int32)
        levels = [
            (
                root_ids,
                np.arange(vocab_size, dtype=np.int32),
                root_ids,
                keys,
                np.bincount(tokens[training_mask], None, vocab_size),
            )
        ]
        level_offsets, ngram_ids = [0, vocab_size], tokens
        for _ in range(order - 1):
            positions = 1 + np.flatnonzero(
                (ngram_ids[:-1] != ROOT) & (tokens[1:] != START)
            ).astype(np.int32)
            arcs, arc_indices = np.unique(
                ngram_ids[positions - 1] * np.int64(vocab_size) + tokens[positions],
                return_inverse=True,
            )
            context, word = (
                part.astype(np.int32) for part in np.divmod(arcs, vocab_size)
            )
            suffix = np.empty_like(context)
            suffix[arc_indices] = ngram_ids[positions]
            level_keys = (
                _mix_hashes(
                    _mix_hashes(levels[-1][3][context - level_offsets[-2]]) + keys[word]
                )
                << 1
            )
            levels.append(
                (
                    context,
                    word,
                    suffix,
                    level_keys,
                    np.bincount(arc_indices[training_mask[positions]], None, len(arcs)),
                )
            )
            ngram_ids = np.full_like(tokens, ROOT)
            ngram_ids[positions] = level_offsets[-1] + arc_indices
            level_offsets.append(level_offsets[-1] + len(arcs))
        columns = map(np.concatenate, zip(*levels, strict=True))
        return cls(
            tokens,
            np.flatnonzero(tokens == START),
            [slice(*span) for span in pairwise(level_offsets)],
            *columns
        )


class NGramAutomaton:
    """States are contexts seen in training. Arcs consume a word seen in that context; failure arcs back off by one word.

    At the root, a token with count c has probability (c + 1) / ``root_total``. A context with count n interpolates
    its own relative frequencies with the next shorter context, which has weight s / (s + sqrt(n)), where s is
    ``smoothing``. This is Jelinek-Mercer smoothing with count-dependent weights; probabilities sum to 1 in every state.
    """

    def __init__(
        self, ngrams: NGrams, counts: np.ndarray, root_total: int, smoothing: float
    ):
        """Build the automaton from a block's ``ngrams`` and their corpus-wide ``counts``."""
        self._order = len(ngrams.levels)
        self._words = ngrams.levels[0].stop
        num_contexts = ngrams.levels[-1].start
        backoff = smoothing / (smoothing + np.sqrt(counts[:num_contexts]))
        probability = (counts + 1) / root_total
        probability[START] = 1
        is_state = (
            (counts > 0)
            & (ngrams.word != END)
            & (np.arange(len(counts)) < num_contexts)
        )
        target = np.where(is_state, np.arange(len(counts), dtype=np.int32), ROOT)
        for level in ngrams.levels[1:]:
            context = ngrams.context[level]
            suffix = ngrams.suffix[level]
            frequency = counts[level] / np.maximum(counts[context], 1)
            probability[level] = frequency + backoff[context] * (
                probability[suffix] - frequency
            )
            target[level] = np.where(is_state[level], target[level], target[suffix])

        is_arc = (counts > 0) | (ngrams.context == ROOT)
        self._arcs = self._arc(ngrams.context[is_arc], ngrams.word[is_arc])
        self._arc_target = target[is_arc]
        self._arc_weight = np.log10(probability[is_arc])
        self._failure_target = ngrams.suffix[:num_contexts]
        self._failure_weight = np.log10(backoff)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a single left-to-right pass.

        Tokens are split into lanes that are processed in lockstep. A state depends on at most ``order - 1`` tokens, so
        starting each lane that many tokens early puts it in the correct state by its first token.
        """
        overlap = self._order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _TOKENS_PER_LANE), constant_values=END
        )
        steps = sliding_window_view(padded, overlap + _TOKENS_PER_LANE)[
            ::_TOKENS_PER_LANE
        ].T
        states = np.full(steps.shape[1], ROOT)
        weights = np.zeros(steps.shape)
        for words, step_weights in zip(steps, weights, strict=True):
            pending_lanes = np.arange(len(states))
            while len(pending_lanes):
                arc_keys = self._arc(states[pending_lanes], words[pending_lanes])
                arc_indices = np.minimum(
                    self._arcs.searchsorted(arc_keys), len(self._arcs) - 1
                )
                found = self._arcs[arc_indices] == arc_keys
                matched_lanes = pending_lanes[found]
                pending_lanes = pending_lanes[~found]
                arc_indices = arc_indices[found]
                step_weights[matched_lanes] += self._arc_weight[arc_indices]
                states[matched_lanes] = self._arc_target[arc_indices]
                step_weights[pending_lanes] += self._failure_weight[
                    states[pending_lanes]
                ]
                states[pending_lanes] = self._failure_target[states[pending_lanes]]
        return weights[overlap:].T.ravel()[: len(tokens)]

    def _arc(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states * np.int64(self._words) + words


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIER
    return hashes ^ hashes >> 32
