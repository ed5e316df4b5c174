"""Encode texts into SentencePiece ids using Viterbi search, and decode ids back to text.

An Aho-Corasick automaton over the vocabulary scans each text once and reports, through the output links of each state,
every piece that ends at the current position. Each match relaxes the best score at that position, so no lattice is
built and no lookup is repeated. The SentencePiece library is only used to read the model file.

For a unigram model, the encoding is the segmentation with the highest total score. A BPE model's scores are merge
ranks, so maximizing their sum does not give its encoding. Instead, a piece may only relax a score if the merge order
allows it to follow the previous piece, which yields exactly the same ids as applying the merges.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from plenaria.llm.batches import (
    to_binary_array,
    map_texts,
    offsets,
    cache_per_worker,
    to_utf8_buffer,
)
from plenaria.llm.columns import sanitized_text, with_struct_fields
from plenaria.llm.merge_order import AdjacencyRule, build_adjacency_rule
from plenaria.llm.word_cache import ID_LIST_TYPE, WordCache, pretokenize

_SPACE_MARK = "\u2581"
# SentencePiece scores an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
# Any normalisation of whitespace, case or compatibility characters changes this text.
_NORMALISATION_PROBE = " A  \ufb01\u2460e\u0301\t\n"


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``round_trip`` (whether the ids decode to the original text) to ``docs``.

    Out-of-vocabulary characters fall back to byte pieces, or to the unknown piece if the model has no byte fallback.
    Encoding is lossless for a model with byte fallback and no normalisation. To guarantee this, a literal U+2581 is
    encoded as bytes, whereas SentencePiece itself treats it as a space. User-defined symbols get no precedence over
    other pieces.

    Ties between segmentations are broken in favour of the longer last piece. Null and empty texts produce no pieces.
    Rows are encoded independently, without truncation or a shuffle, so ids, duplicate rows and empty input need no
    special handling.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, Path(model_path).read_bytes(), PieceCodec
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        is_lossless = pc.equal(get_codec().decode_bytes(ids), texts.cast(pa.binary()))
        columns = {
            "piece_ids": ids,
            "n_pieces": ids.value_lengths().cast(pa.int64()),
            "round_trip": is_lossless,
        }
        return pa.record_batch(columns).to_struct_array()

    return with_struct_fields(
        docs,
        map_texts(
            sanitized_text(),
            encode,
            "piece_ids array<int>, n_pieces long, round_trip boolean",
        ),
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column.

    A null list decodes to an empty string, as do control pieces. Null and out-of-range ids decode as the unknown piece,
    and byte pieces that are not valid UTF-8 are replaced with U+FFFD.
    """
    get_codec = cache_per_worker(
        df.sparkSession, Path(model_path).read_bytes(), PieceCodec
    )

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                data.decode(errors="replace")
                for data in get_codec().decode_bytes(ids).to_pylist()
            ],
            pa.string(),
        )

    return df.withColumn("text", F.arrow_udf(decode, "string")("piece_ids"))


class Segmenter:
    """Viterbi segmenter over the vocabulary ``pieces``, which maps each piece string to its id and score.

    If ``may_follow`` is given, piece scores are ignored: the transitions it allows score 0 and all others are forbidden.
    The rule must leave exactly one path to each position, as a BPE merge order does.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        byte_ids: Mapping[int, int],
        unknown_id: int,
        may_follow: AdjacencyRule | None = None,
    ):
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id
        self._may_follow = may_follow or (lambda left, right: True)
        self._ids = {piece: piece_id for piece, (piece_id, _) in pieces.items()}
        self._automaton = ahocorasick.Automaton()
        for piece, (_, score) in pieces.items():
            self._automaton.add_word(
                piece, (piece, len(piece), 0.0 if may_follow else score)
            )
        # A character that occurs only inside longer pieces may still need to be encoded on its own.
        unknown_score = min(score for _, score in pieces.values()) - _UNKNOWN_PENALTY
        for character in set("".join(pieces)) - pieces.keys():
            self._automaton.add_word(character, (character, 1, unknown_score))
        self._automaton.make_automaton()

    def segment(self, text: str) -> list[int]:
        """Return the piece ids of the best segmentation of ``text``."""
        # No piece spans a character missing from the automaton, so the search restarts with a score of 0 after one.
        best_scores = [0.0] * (len(text) + 1)
        last_pieces = [""] * (len(text) + 1)
        may_follow = self._may_follow
        for end, (piece, length, piece_score) in self._automaton.iter(text):
            score = best_scores[end - length] + piece_score
            if (not last_pieces[end] or score > best_scores[end]) and may_follow(
                last_pieces[end - length], piece
            ):
                best_scores[end], last_pieces[end] = score, piece
        ids, end = [], len(text) - 1
        while end >= 0:
            piece = last_pieces[end] or text[end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += self._fallback_reversed(piece)
            end -= len(piece)
        ids.reverse()
        return ids

    def segment_all(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of the best segmentation of each text."""
        return pa.array(
            [self.segment(text) for text in texts.to_numpy(zero_copy_only=False)],
            ID_LIST_TYPE,
        )

    def _fallback_reversed(self, character: str) -> list[int]:
        return (
            [self._byte_ids[byte] for byte in character.encode()[::-1]]
            if self._byte_ids
            else [self._unknown_id]
        )


class PieceCodec:
    """Encodes and decodes arrays of texts using a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        pieces, byte_ids, piece_bytes = {}, {}, []
        for piece_id in range(processor.piece_size()):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                piece_bytes.append(bytes.fromhex(piece[3:-1]))
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                piece_bytes.append(processor.decode([piece_id]).encode())
            else:
                pieces[piece] = (piece_id, processor.get_score(piece_id))
                piece_bytes.append(piece.encode())
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._unknown_id = processor.unk_id()
        self._normalise = lambda text: processor.normalize(text).replace(
            _SPACE_MARK, " "
        )
        self._prefix = " " if self._normalise("a").startswith(" ") else ""
        self._is_verbatim = (
            self._normalise(_NORMALISATION_PROBE) == self._prefix + _NORMALISATION_PROBE
        )
        can_cache_words = (pretokenize(pa.array(list(pieces)))[1] == 1).all()
        segment = Segmenter(
            pieces, byte_ids, self._unknown_id, _infer_adjacency_rule(pieces)
        ).segment_all
        self._segment = WordCache(segment).encode if can_cache_words else segment

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        if self._is_verbatim:
            texts = texts.cast(pa.string())
            texts = pc.if_else(
                pc.equal(texts, ""),
                texts,
                pc.binary_join_element_wise(self._prefix, texts, ""),
            )
        else:
            texts = pa.array(
                [self._normalise(text) for text in texts.to_pylist()], pa.string()
            )
        return self._segment(texts)

    def decode_bytes(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        data, byte_offsets = to_utf8_buffer(self._spellings.take(ids))
        decoded = to_binary_array(
            data,
            byte_offsets[offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
        )
        unprefixed = pc.binary_replace_slice(decoded, 0, len(self._prefix), "")
        return pc.if_else(pc.starts_with(decoded, self._prefix), unprefixed, decoded)


def _infer_adjacency_rule(
    pieces: Mapping[str, tuple[int, float]],
) -> AdjacencyRule | None:
    """Return the adjacency rule for a BPE model, or ``None`` for any other model.

    BPE models are detected by their scores: merge ranks are integers, whereas log-probabilities are not.
    """
    scores = {piece: score for piece, (_, score) in pieces.items()}
    return (
        build_adjacency_rule(scores)
        if all(score.is_integer() for score in scores.values())
        else None
    )
