"""Token counting with a unigram model (Kudo 2018), using dynamic programming over a trie of pre-tokens.

The best segmentation of a prefix doesn't depend on what follows it. Each task therefore inserts its distinct
pre-tokens into a trie, computes one forward score per node, and caches the token count of each pre-token. Later
occurrences are cache lookups. No shuffle is required.
"""

import math
import os
import re
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import StarloomError
from starloom.llm.frames import pack_columns, unpack_columns
from starloom.llm.tables import read_documents

MODEL_FILE = "piece_bpe_32k.model"
MAX_TRIE_NODES = 1_000_000

# Matches a word with its leading spaces, trailing spaces at the end of a line, or a line feed.
_PRE_TOKEN_PATTERN = re.compile(r" *+[^ \n]+| +|\n")
_SPACE_MARK = "▁"
# An unknown character scores this much below the least likely piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Subword pieces and their log-probabilities.

    Attributes:
        byte_fallback: if true, an out-of-vocabulary character counts as one token per UTF-8 byte; otherwise it
            counts as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True


def load_vocabulary(path: str | None = None) -> UnigramVocabulary:
    """Load the vocabulary from a SentencePiece model file, by default ``MODEL_FILE`` in ``TOKENIZER_DIR``.

    A unigram model's scores are used unchanged. A BPE model stores ranks instead, which are converted to
    probabilities using Zipf's law. Token counts then come from the most likely segmentation and approximate those
    of the BPE merges.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise StarloomError("name a SentencePiece model file, or set TOKENIZER_DIR")
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    piece_ids = range(model.get_piece_size())
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_token_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        pieces_by_rank = dict(
            enumerate(sorted(scores, key=scores.get, reverse=True), start=1)
        )
        normalizer = sum(1 / rank for rank in pieces_by_rank)
        scores = {
            piece: -math.log(rank * normalizer)
            for rank, piece in pieces_by_rank.items()
        }
    return UnigramVocabulary(scores, any(map(model.is_byte, piece_ids)))


def pre_tokenize(text: str | None) -> list[str]:
    """Split a text into pre-tokens, which no token crosses. Prepends a space so the first word is like any other."""
    return _PRE_TOKEN_PATTERN.findall(" " + text) if text else []


class PreTokenTrie(dict):
    """A cache from pre-token to token count, populated on first access.

    Each trie node represents a prefix and stores the score and length of its best segmentation. The trie is reset
    when it reaches ``max_nodes``, which bounds memory use without affecting the counts.
    """

    def __init__(self, vocabulary: UnigramVocabulary, max_nodes: int = MAX_TRIE_NODES):
        self._vocabulary = vocabulary
        self._max_nodes = max_nodes
        self._endings = {
            piece[start:] for piece in vocabulary.scores for start in range(len(piece))
        }
        self._unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        )
        self._start_afresh()

    def _start_afresh(self) -> None:
        self.clear()
        self._children: dict[int, int] = {}
        self._scores, self._tokens = array("d", [0.0]), array("q", [0])

    @property
    def nodes(self) -> int:
        """The number of scored prefixes in the trie."""
        return len(self._children)

    def __missing__(self, pre_token: str) -> int:
        if self.nodes >= self._max_nodes:
            self._start_afresh()
        path = [0]
        for character in pre_token:
            # A code point fits in 21 bits, so the parent node and character pack into one integer edge key.
            node = self._children.setdefault(
                path[-1] << 21 | ord(character), len(self._scores)
            )
            if node == len(self._scores):
                self._score_next_prefix(pre_token, path)
            path.append(node)
        self[pre_token] = self._tokens[path[-1]]
        return self[pre_token]

    def _score_next_prefix(self, pre_token: str, path: list[int]) -> None:
        """Run one Viterbi forward step: pick the last piece that maximizes its score plus the preceding prefix's."""
        end = len(path)
        piece_scores = self._vocabulary.scores
        best_score, best_count = -math.inf, 0
        if pre_token[end - 1] not in piece_scores:
            fallback_count = (
                len(pre_token[end - 1].encode())
                if self._vocabulary.byte_fallback
                else 1
            )
            best_score = self._scores[path[-1]] + self._unknown_score
            best_count = self._tokens[path[-1]] + fallback_count
        for start in range(end - 1, -1, -1):
            piece = pre_token[start:end]
            if piece in piece_scores:
                score = self._scores[path[start]] + piece_scores[piece]
                count = self._tokens[path[start]] + 1
                if score > best_score or score == best_score and count < best_count:
                    best_score, best_count = score, count
            elif piece not in self._endings:
                break
        self._scores.append(best_score)
        self._tokens.append(best_count)


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, max_trie_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens``, the length of the most likely segmentation of each ``text``.

    Texts are not normalized, and no BOS or EOS token is added. Both counts are 0 for null and empty texts. Ties
    between equally likely segmentations go to the shortest.
    """

    @F.arrow_udf("n_pre_tokens bigint, n_tokens bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = PreTokenTrie(vocabulary, max_trie_nodes)
        result_type = pa.struct({"n_pre_tokens": pa.int64(), "n_tokens": pa.int64()})
        for texts in batches:
            pre_tokenized = (pre_tokenize(text.as_py()) for text in texts)
            yield pa.array(
                [
                    (len(pre_tokens), sum(map(trie.__getitem__, pre_tokens)))
                    for pre_tokens in pre_tokenized
                ],
                result_type,
            )

    with_counts = pack_columns(docs, counts=count_tokens_udf(F.make_valid_utf8("text")))
    return unpack_columns(
        with_counts, n_pre_tokens="counts.n_pre_tokens", n_tokens="counts.n_tokens"
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token counts, with its language and source for token budgeting."""
    docs = read_documents(spark, data_dir).select("doc_id", "lang", "source", "text")
    return count_tokens(docs, load_vocabulary(model_path)).drop("text")
