"""Test token counts against the Unigram model from the tokenizers library."""

import random

import pytest
from tokenizers import Tokenizer, models, normalizers

from lendlake.llm import queries
from lendlake.llm.corpus import vocabulary_file
from lendlake.llm.token_counts import read_scored_pieces
from tests.llm.corpora import sample_texts
from tests.support import sample_dir, collect_tuples


def reference_token_counts(texts, pieces, byte_fallback=True):
    reserved = ["<unk>", *[f"<0x{byte:02X}>" for byte in range(256)]]
    tokenizer = Tokenizer(
        models.Unigram(
            [*[(piece, 0.0) for piece in reserved], *pieces.items()], 0, byte_fallback
        )
    )
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    )
    return [len(tokenizer.encode(text or "").ids) for text in texts]


def collect_counts(df):
    return [count for _, count in sorted(collect_tuples(df))]


@pytest.fixture(scope="module")
def pieces():
    return read_scored_pieces(vocabulary_file("piece_bpe_32k.model"))


def test_query_matches_reference_token_counts(spark, pieces):
    texts = [text for _, text in sorted(sample_texts().items())]
    assert collect_counts(
        queries.token_counts(spark, sample_dir("sf0.001"))
    ) == reference_token_counts(texts, pieces)
