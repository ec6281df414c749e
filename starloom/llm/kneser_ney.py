"""Per-class interpolated Kneser-Ney bigram models for two classes, with backoff to counts pooled over both."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DISCOUNT = 0.75
STEM_LETTERS = 4

# Reserved ids that precede the vocabulary: the start-of-text context and the out-of-vocabulary token.
_START, _UNKNOWN, _RESERVED = 0, 1, 2
_BATCH_BYTES = 1024**2


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about 1 MB of whole texts, to bound the memory used by per-word arrays."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    batch_starts = np.flatnonzero(
        np.diff(end_offsets // _BATCH_BYTES, prepend=-1)
    ).tolist()
    return map(slice, batch_starts, [*batch_starts[1:], len(texts)])


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize texts into lowercase alphanumeric words, returning each word's text index and the words."""
    chunks = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = chunks.flatten().dictionary_encode()
    # Dictionary encoding lets the regex run only once per distinct chunk.
    tokens = pc.split_pattern_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+"
    ).take(encoded.indices)
    is_word = pc.not_equal(tokens.flatten(), "")
    text_indices = pc.list_parent_indices(chunks).take(pc.list_parent_indices(tokens))
    return text_indices.filter(is_word).to_numpy(), tokens.flatten().filter(is_word)


class Vocabulary(NamedTuple):
    """Frequent ``words``, plus the prefix ``stems`` used as a fallback for all other words."""

    words: pa.Array
    stems: pa.Array

    @property
    def size(self) -> int:
        """The number of ids, including the reserved ones."""
        return _RESERVED + len(self.words) + len(self.stems)

    def bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and its bigram, encoded as ``context_id * size + word_id``."""
        text_indices, words = split_words(texts)
        stem_ids = pc.add(
            pc.index_in(pc.utf8_slice_codeunits(words, 0, STEM_LETTERS), self.stems),
            len(self.words),
        )
        vocab_ids = pc.coalesce(
            pc.index_in(words, self.words).cast(pa.int64()), stem_ids.cast(pa.int64())
        )
        ids = pc.add(vocab_ids, _RESERVED).fill_null(_UNKNOWN).to_numpy()
        contexts = np.where(
            np.diff(text_indices, prepend=-1) == 0, np.roll(ids, 1), _START
        )
        return text_indices, contexts * self.size + ids


class BigramCounts(NamedTuple):
    """The counts used to fit the models. Each count array has one row per class.

    Attributes:
        bigrams: the encoded frequent bigrams.
        frequent: the number of occurrences of each frequent bigram.
        as_context: per id, its occurrences as the first token of any bigram, frequent or not.
        as_word: per id, its occurrences as the second token of any bigram.
    """

    bigrams: np.ndarray
    frequent: np.ndarray
    as_context: np.ndarray
    as_word: np.ndarray


class TwoClassKneserNey:
    """Estimates the probability of a word given the previous word, for each class.

    Frequent bigram counts are reduced by the discount, and rare bigrams are pruned. The removed mass gives the
    backoff weight when summed by context, and the continuation count when summed by word. Continuation counts
    are also discounted and interpolated with their sum over both classes. As a result, a bigram unseen in a class
    gets its probability from the pooled counts, and sparse evidence makes little difference between the classes.
    """

    def __init__(self, counts: BigramCounts):
        self._size = counts.as_word.shape[1]
        order = np.argsort(counts.bigrams)
        # Sorted for binary search, so lookups build no model-sized table. The last code is an upper-bound sentinel.
        self._bigrams = np.append(counts.bigrams[order], self._size**2)
        contexts, words = np.divmod(self._bigrams[:-1], self._size)
        discounted = np.maximum(counts.frequent[:, order] - DISCOUNT, 0)

        def sum_discounted_by(ids: np.ndarray) -> np.ndarray:
            return np.stack(
                [np.bincount(ids, weights, self._size) for weights in discounted]
            )

        context_totals = np.maximum(counts.as_context, 1)
        # The last column is for pruned or unseen bigrams.
        self._direct = np.pad(
            discounted / context_totals[:, contexts], [(0, 0), (0, 1)]
        )
        self._backoff = 1 - sum_discounted_by(contexts) / context_totals

        continuation = counts.as_word - sum_discounted_by(words)
        pooled = continuation.sum(axis=0) + 1
        class_probs = np.maximum(continuation - DISCOUNT, 0) / np.maximum(
            continuation.sum(axis=1, keepdims=True), 1
        )
        self._unigram = (
            class_probs
            + (1 - class_probs.sum(axis=1, keepdims=True)) * pooled / pooled.sum()
        )

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the probability of each bigram's word given its context, with one row per class."""
        contexts, words = np.divmod(bigrams, self._size)
        positions = np.searchsorted(self._bigrams, bigrams)
        bigram_indices = np.where(self._bigrams[positions] == bigrams, positions, -1)
        return (
            self._direct[:, bigram_indices]
            + self._backoff[:, contexts] * self._unigram[:, words]
        )
