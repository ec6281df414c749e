import math
import os
import random

import pytest
import sentencepiece
from tokenizers.models import Unigram

from starloom.llm.tables import read_documents
from starloom.llm.tokens import (
    MODEL_FILE,
    PreTokenTrie,
    UnigramVocabulary,
    count_tokens,
    load_vocabulary,
    pre_tokenize,
    token_counts,
)

PIECE_SCORES = {
    "a": -3.0,
    "b": -3.0,
    " ": -3.0,
    "ab": -4.0,
    "ba": -7.0,
    "aab": -7.0,
    "abab": -9.0,
    " b": -1.0,
    "bbba": -2.0,
}


def enumerate_segmentations(text):
    if not text:
        yield []
    for piece in filter(text.startswith, PIECE_SCORES):
        yield from (
            [piece, *rest] for rest in enumerate_segmentations(text[len(piece) :])
        )


@pytest.mark.parametrize("max_nodes", [5, 10_000])
def test_counts_use_most_likely_segmentation_with_shortest_as_tiebreak(max_nodes):
    rng = random.Random(1)
    trie = PreTokenTrie(UnigramVocabulary(PIECE_SCORES), max_nodes)
    for _ in range(300):
        word = " " + "".join(rng.choices("ab", k=rng.randrange(10)))
        best_segmentation = max(
            enumerate_segmentations(word),
            key=lambda pieces: (sum(map(PIECE_SCORES.get, pieces)), -len(pieces)),
        )
        assert trie[word] == len(best_segmentation)
        assert trie.nodes < max_nodes + 10


def test_shared_prefix_is_scored_once():
    trie = PreTokenTrie(UnigramVocabulary(PIECE_SCORES))
    assert [trie[word] for word in ("abab", "abba", "ab", "abab")] == [2, 3, 1, 2]
    assert trie.nodes == 6


def test_unknown_character_uses_byte_fallback_or_single_token():
    assert [
        PreTokenTrie(UnigramVocabulary(PIECE_SCORES, byte_fallback))["a€b"]
        for byte_fallback in (True, False)
    ] == [5, 3]


def test_pre_tokenization_is_lossless():
    assert pre_tokenize("a  b\tc \n\nd ") == [" a", "  b\tc", " ", "\n", "\n", "d", " "]
    assert pre_tokenize(None) == pre_tokenize("") == []


def test_counts_match_reference_unigram_tokenizer_on_full_texts(docs, results_of):
    vocabulary = load_vocabulary()
    assert sum(map(math.exp, vocabulary.scores.values())) == pytest.approx(1)
    min_score = min(vocabulary.scores.values())
    reserved_tokens = [
        ("<unk>", min_score),
        *[(f"<0x{byte:02X}>", min_score) for byte in range(256)],
    ]
    reference_tokenizer = Unigram(
        [*reserved_tokens, *vocabulary.scores.items()], unk_id=0, byte_fallback=True
    )
    for row in results_of(docs, count_tokens(docs, vocabulary)):
        assert row.n_tokens == (
            len(reference_tokenizer.tokenize(" " + row.text)) if row.text else 0
        )


def test_counts_approximate_bpe_with_same_vocabulary(spark, small_dir):
    bpe_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )
    expected = sum(
        len(bpe_tokenizer.encode(row.text))
        for row in read_documents(spark, small_dir).collect()
    )
    assert sum(
        row.n_tokens for row in token_counts(spark, small_dir).collect()
    ) == pytest.approx(expected, rel=0.04)
