"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model file is compiled into a cascade: the normaliser, the pieces, and a byte fallback for
out-of-vocabulary characters. Each text is composed with it, and the shortest path is the encoding.

In a unigram model, a piece's weight is its negative log probability. BPE scores are merge ranks,
which cannot be meaningfully summed, so a piece has weight zero if the merge rules allow it after
the previous piece, and infinity otherwise. Both give the same ids as the ``sentencepiece`` library.

User-defined pieces, such as chat markers, get a score bonus in a unigram model. In a BPE model they
are split out before any merge, using leftmost-longest matching.
"""

import re
from collections.abc import Iterable, Sequence
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from creaseline.errors import ConfigurationError
from creaseline.llm.batches import map_columns
from creaseline.llm.documents import text_or_empty
from creaseline.llm.lattice import Lattice, MergeRules
from creaseline.llm.normaliser import SPACE_MARK, Normaliser, build_alternation_pattern
from creaseline.llm.word_memo import CachedWordEncoder

# Extra cost of a fallback over that of the rarest piece.
FALLBACK_PENALTY = 10.0
# Score bonus for each byte of a user-defined piece after the first.
USER_PIECE_REWARD = 0.1
# Bytes of text per encoding batch, capped because the per-word and per-piece arrays are larger.
ENCODING_BATCH_BYTES = 2 * 1024 * 1024

_Piece = ModelProto.SentencePiece
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class _OutputLabels(dict):
    """Maps a piece to its output id, and an out-of-vocabulary character to its byte ids.

    Models without byte fallback map such characters to the ``unknown`` id instead.
    """

    unknown: int | None = None

    def __missing__(self, character: str) -> list[int]:
        if self.unknown is not None:
            return [self.unknown]
        return [self[f"<0x{byte:02X}>"][0] for byte in character.encode()]


def _collapse_label_runs(encodings: pa.ListArray, label: int) -> pa.ListArray:
    """Collapse consecutive occurrences of ``label`` within each encoding into one."""
    ids = encodings.values.to_numpy()
    offsets = encodings.offsets.to_numpy()
    duplicate_indices = np.flatnonzero((ids[1:] == label) & (ids[:-1] == label)) + 1
    duplicate_indices = np.setdiff1d(duplicate_indices, offsets)
    offsets = (offsets - np.searchsorted(duplicate_indices, offsets)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.delete(ids, duplicate_indices))


def _check_supported(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    unsupported = {
        "words or characters as units": trainer.model_type
        in (TrainerSpec.WORD, TrainerSpec.CHAR),
        "spaces as suffixes": trainer.treat_whitespace_as_suffix,
        "unmarked spaces": not normaliser.escape_whitespaces,
        "unused pieces": any(entry.type == _Piece.UNUSED for entry in model.pieces),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ConfigurationError(
            f"Cannot compile a SentencePiece model with {', '.join(found)}."
        )


def _build_piece_lattice(model: ModelProto, user_pieces: Sequence[str]) -> Lattice:
    costs = {
        entry.piece: -entry.score
        for entry in model.pieces
        if entry.type == _Piece.NORMAL
    }
    if model.trainer_spec.model_type == TrainerSpec.UNIGRAM:
        user_costs = {
            piece: USER_PIECE_REWARD * (1 - len(piece.encode()))
            for piece in user_pieces
        }
        return Lattice(costs | user_costs, max(costs.values()) + FALLBACK_PENALTY)
    merge_ranks = {
        (piece[:split_at], piece[split_at:]): rank
        for piece, rank in costs.items()
        for split_at in range(1, len(piece))
        if all(
            len(part) == 1 or part in costs
            for part in (piece[:split_at], piece[split_at:])
        )
    }
    return Lattice(dict.fromkeys(costs, 0.0), rules=MergeRules(merge_ranks))


def _borders(model: ModelProto) -> np.ndarray:
    """Return a mask of the byte pairs that no piece spans.

    Every path has a piece boundary between such bytes, so a text can safely be split there.
    """
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    matchable_types = _Piece.NORMAL, _Piece.USER_DEFINED
    pieces = (
        entry.piece.encode() for entry in model.pieces if entry.type in matchable_types
    )
    for pair in {pair for piece in pieces for pair in pairwise(piece)}:
        is_boundary[pair] = False
    return is_boundary


def _get_surface_bytes(model: ModelProto, entry: _Piece) -> bytes | None:
    if entry.type == _Piece.BYTE:
        return bytes.fromhex(entry.piece[3:5])
    if entry.type == _Piece.UNKNOWN:
        return model.trainer_spec.unk_surface.encode()
    return (
        None
        if entry.type == _Piece.CONTROL
        else entry.piece.replace(SPACE_MARK, " ").encode()
    )


def _decode_utf8(spelled: bytes) -> str:
    try:
        return spelled.decode()
    except UnicodeDecodeError:
        escaped = spelled.decode(errors="surrogateescape")
        return _ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", escaped)


class PieceTransducer:
    """A compiled model. Its size depends only on the vocabulary, so it is safe to broadcast."""

    def __init__(self, model_path: str):
        model = ModelProto.FromString(Path(model_path).read_bytes())
        _check_supported(model)
        entries = list(enumerate(model.pieces))
        user_pieces = [
            entry.piece for entry in model.pieces if entry.type == _Piece.USER_DEFINED
        ]
        is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self._unmerged = re.compile(
            f"({build_alternation_pattern(user_pieces if is_bpe else [])})"
        )
        self._normalise = Normaliser(model.normalizer_spec, spared=user_pieces)
        denormaliser_spec = model.denormalizer_spec
        self._denormalise = (
            Normaliser(denormaliser_spec)
            if denormaliser_spec.precompiled_charsmap
            else str
        )
        self._lattice = _build_piece_lattice(model, user_pieces)
        self._labels = _OutputLabels(
            {entry.piece: (piece_id,) for piece_id, entry in entries}
        )
        if not model.trainer_spec.byte_fallback:
            self._labels.unknown = next(
                piece_id for piece_id, entry in entries if entry.type == _Piece.UNKNOWN
            )
        self._memo = CachedWordEncoder(self._word_labels, _borders(model), pa.int32())
        self._surfaces = pa.array(
            [_get_surface_bytes(model, entry) for entry in model.pieces], pa.binary()
        )
        self._silent = {
            piece_id for piece_id, entry in entries if entry.type == _Piece.CONTROL
        }
        self._word_starts = {
            piece_id: e.piece
            for piece_id, e in entries
            if e.piece.startswith(SPACE_MARK)
        }

    def _word_labels(self, word: str) -> list[int]:
        path = []
        for i, segment in enumerate(self._unmerged.split(word)):
            path += [segment] if i % 2 else self._lattice.shortest_path(segment)
        return [piece_id for piece in path for piece_id in self._labels[piece]]

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as the piece ids along its shortest path."""
        encodings = self._memo([self._normalise(text) for text in texts])
        unknown_id = self._labels.unknown
        return (
            encodings
            if unknown_id is None
            else _collapse_label_runs(encodings, unknown_id)
        )

    def _spaces_added(self, ids: Iterable[int]) -> int:
        """Count the leading spaces in the decoded text that are attributable to the normaliser."""
        squeeze_spaces = self._normalise.squeeze_spaces
        num_spaces = 0
        for piece_id in ids:
            if piece_id in self._silent:
                continue
            num_spaces += piece_id in self._word_starts and (
                self._normalise.leading_space or squeeze_spaces
            )
            if not squeeze_spaces or self._word_starts.get(piece_id) != SPACE_MARK:
                break
        return num_spaces

    def _between_controls(self, ids: list[int | None]) -> list[bytes] | None:
        """Return the bytes of each run between control ids, or None if any id is invalid."""
        if not all(
            piece_id is not None and 0 <= piece_id < len(self._surfaces)
            for piece_id in ids
        ):
            return None
        runs = (
            run
            for is_control, run in groupby(ids, self._silent.__contains__)
            if not is_control
        )
        return [b"".join(self._surfaces.take(list(run)).to_pylist()) for run in runs]

    def _text(self, spelled: bytes | None, ids: pa.ListScalar) -> str | None:
        runs = self._between_controls(ids.as_py()) if spelled is None else [spelled]
        if runs is None:
            return None
        text = "".join(map(_decode_utf8, runs))
        return self._denormalise(
            text[self._spaces_added(piece_id.as_py() for piece_id in ids) :]
        )

    def decode(self, encodings: pa.ListArray) -> list[str | None]:
        """Decode piece ids to text. An encoding with an out-of-vocabulary id gives None."""
        vocab_indices = pc.index_in(
            encodings.values, pa.array(range(len(self._surfaces)), pa.int32())
        )
        surfaces = pa.ListArray.from_arrays(
            encodings.offsets, self._surfaces.take(vocab_indices)
        )
        return list(
            map(self._text, pc.binary_join(surfaces, b"").to_pylist(), encodings)
        )


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each full text, returning ``doc_id, n_pieces, piece_ids, lossless`` per input row.

    No BOS or EOS id is added. ``lossless`` is true if decoding the ids reproduces the text. It is
    false if the normaliser changes the text, as with a literal ``▁``, or if a model without
    byte fallback emits one unknown id for a run of out-of-vocabulary characters. Ties between
    merges go to the leftmost, and ties between paths go to the one with the longer last piece.

    Null and empty texts have no pieces. Time and memory are linear in text length. Null ids and
    duplicate rows pass through, other columns are ignored, and empty input gives empty output.
    """
    transducer_bc = docs.sparkSession.sparkContext.broadcast(
        PieceTransducer(model_path)
    )

    def encode_and_verify(texts: pa.Array) -> tuple:
        ids = transducer_bc.value.encode(texts.to_pylist())
        decoded = pa.array(transducer_bc.value.decode(ids), texts.type)
        return pc.list_value_length(ids), ids, pc.equal(decoded, texts)

    return map_columns(
        docs.select("doc_id", text_or_empty()),
        encode_and_verify,
        reads=["text"],
        keeps=["doc_id"],
        adds="n_pieces bigint, piece_ids array<int>, lossless boolean",
        slice_bytes=ENCODING_BATCH_BYTES,
    )


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``doc_id, piece_ids`` into ``doc_id, text``, one row per input row.

    Control ids produce no text, and each invalid UTF-8 byte becomes U+FFFD. A null or empty list
    gives an empty string; a list with a null or out-of-vocabulary id gives null. Lists are never
    truncated, other columns are ignored, and empty input gives empty output.
    """
    transducer_bc = encoded_df.sparkSession.sparkContext.broadcast(
        PieceTransducer(model_path)
    )
    return map_columns(
        encoded_df.selectExpr("doc_id", "coalesce(piece_ids, array()) AS piece_ids"),
        lambda ids: [transducer_bc.value.decode(ids)],
        reads=["piece_ids"],
        keeps=["doc_id"],
        adds="text string",
    )
