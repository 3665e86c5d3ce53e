"""Token counting for a unigram tokenizer, using Viterbi search without materializing the tokens."""

import math
from collections.abc import Collection, Mapping, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from lendlake.llm.arrays import flat_bytes, lengths_to_offsets, segment_sums
from lendlake.llm.batches import MEGABYTE, derive_columns, cache_per_worker
from lendlake.llm.words import SPACE, MemoizedFunction, split_before

# The SentencePiece space marker, and the penalty for an unknown character relative to the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


def read_scored_pieces(path: str) -> dict[str, float]:
    """Read a unigram vocabulary of pieces and scores from a SentencePiece model, excluding special pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = (
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    )
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }


def count_tokens(
    docs: DataFrame,
    pieces: Mapping[str, float],
    byte_fallback: bool = True,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep_cols` and `n_tokens`, the length of its text's best segmentation into `pieces`.

    Spaces become `SPACE_MARK` and one more is prepended. The best segmentation has the highest total score.
    As in the `tokenizers` library, ties go to the longest last piece at every position. An out-of-vocabulary
    character counts as one token per UTF-8 byte; without `byte_fallback`, each run of them is one token.

    A null or empty text has 0 tokens, and duplicate rows are counted separately. No shuffle is required.
    """
    get_counter = cache_per_worker(
        docs.sparkSession,
        lambda vocab: PieceCounter(vocab, byte_fallback),
        dict(pieces),
    )
    return derive_columns(
        docs,
        "text",
        lambda texts: {"n_tokens": get_counter()(texts)},
        "n_tokens long",
        keep_cols,
        4 * MEGABYTE,
    )


class PieceCounter:
    """Counts the tokens in each text of an Arrow array.

    Two characters that are never adjacent within a piece always form a token boundary. Texts are split
    at these boundaries, and each distinct chunk is searched once.
    """

    def __init__(self, pieces: Mapping[str, float], byte_fallback: bool):
        pieces = {
            piece.replace(SPACE_MARK, " "): score for piece, score in pieces.items()
        }
        self._matcher = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._matcher.add_word(piece, (len(piece), score))
        self._matcher.make_automaton()
        self._unknown_score = min(pieces.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._always_parted = _mark_splittable_byte_pairs(pieces)
        self._chunk_counts = MemoizedFunction(self._count_chunks)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flat_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], SPACE)
        offsets = offsets + lengths_to_offsets(is_nonempty)
        chunks, chunk_offsets = split_before(
            data, offsets, self._always_parted[np.roll(data, 1), data]
        )
        return segment_sums(self._chunk_counts(chunks).to_numpy(), chunk_offsets)

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        return pa.array(
            map(self._count, chunks.cast(pa.string()).to_pylist()), pa.int64()
        )

    def _count(self, chunk: str) -> int:
        """Count the tokens on the Viterbi path. Relies on matches being ordered by end position, longest first."""
        matches = self._matcher.iter(chunk)
        no_match = (-1, (0, 0.0))
        match_end, (length, score) = next(matches, no_match)
        scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        for position, char in enumerate(chunk):
            best_score, count, is_piece = -math.inf, 0, False
            while match_end == position:
                if (path_score := scores[-length] + score) > best_score:
                    best_score = path_score
                    count = counts[-length] + 1
                is_piece = length == 1
                match_end, (length, score) = next(matches, no_match)
            if (
                is_unknown := not is_piece
                and scores[-1] + self._unknown_score > best_score
            ):
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + (
                    len(char.encode()) if self._byte_fallback else not prev_is_unknown
                )
            prev_is_unknown = is_unknown
            scores.append(best_score)
            counts.append(count)
        return counts[-1]


def _mark_splittable_byte_pairs(pieces: Collection[str]) -> np.ndarray:
    """Mark byte pairs that occur in no piece and where either byte is itself a piece, ending any unknown run."""
    is_piece = np.array([byte < 0x80 and chr(byte) in pieces for byte in range(256)])
    is_splittable = is_piece[:, None] | is_piece
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_splittable[pair] = False
    return is_splittable
