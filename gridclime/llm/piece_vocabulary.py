"""A SentencePiece model stored as arrays for vectorised batch lookups."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from gridclime.llm.words import (
    HASH_BASE,
    code_points,
    lengths_to_offsets,
    run_sums,
    mix_hashes,
)

SPACE_MARK = "▁"
_NO_MERGE_RANK = np.inf
_DIRECTORY_BITS = 18
_DIRECTORY_SHIFT = np.uint64(64 - _DIRECTORY_BITS)

# Log-probability penalty for an unknown character in a unigram model, relative to the rarest piece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class MergeHistory:
    """The BPE merge sequence that builds each piece from its characters, indexed by piece id and step.

    `ranks` holds the merge rank at each step; `first` and `last` hold the leftmost and rightmost pieces before it.
    """

    ranks: np.ndarray
    first: np.ndarray
    last: np.ndarray


@dataclass(frozen=True)
class PieceVocabulary:
    """A unigram or BPE vocabulary. Per-piece arrays are indexed by id, except `sorted_keys` and `sorted_ids`.

    `directory` maps a hash prefix to its start offset in `sorted_keys`. `inner_pairs` holds the hashes of all
    character bigrams that occur within a piece. `byte_ids` is empty without byte fallback, and `merges` is None
    for a unigram model.
    """

    serialized: bytes
    surfaces: pa.Array
    scores: np.ndarray
    keys: np.ndarray
    shifts: np.ndarray
    sorted_keys: np.ndarray
    sorted_ids: np.ndarray
    directory: np.ndarray
    inner_pairs: np.ndarray
    longest: int
    unknown_id: int
    byte_ids: np.ndarray
    merges: MergeHistory | None

    @classmethod
    def load(cls, path: str | Path) -> PieceVocabulary:
        """Load a `.model` file on the driver. The arrays ship with the tasks, so executors do not need the file.

        BPE models are detected by their scores, which are integer ranks. Models with user-defined
        symbols are not supported.
        """
        model = SentencePieceProcessor(
            model_proto=(serialized := Path(path).read_bytes())
        )
        ids = list(range(model.get_piece_size()))
        pieces = model.id_to_piece(ids)
        scores = np.array(model.get_score(ids))
        is_byte = model.is_byte(ids)
        is_control = model.is_control(ids)
        normal_ids = np.flatnonzero(
            ~np.any(
                [is_byte, is_control, model.is_unknown(ids), model.is_unused(ids)],
                axis=0,
            )
        )
        scores[model.unk_id()] = scores[normal_ids].min() - _UNKNOWN_PENALTY

        surfaces = [
            b"" if is_control[id] else pieces[id].replace(SPACE_MARK, " ").encode()
            for id in ids
        ]
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        byte_ids = [
            model.piece_to_id(f"<0x{value:02X}>") for value in range(256 * any(is_byte))
        ]
        for value, id in enumerate(byte_ids):
            surfaces[id] = bytes([value])

        characters, offsets = code_points(pa.array(pieces))
        lengths = np.diff(offsets)
        hashes = character_hashes(characters)
        exponents = np.repeat(offsets[1:], lengths) - np.arange(offsets[-1]) - 1
        keys = run_sums(hashes * HASH_BASE ** exponents.astype(np.uint64), offsets)
        is_inner = ((exponents > 0) & np.repeat(np.isin(ids, normal_ids), lengths))[:-1]
        sorted_ids = normal_ids[np.argsort(keys[normal_ids])].astype(np.int32)
        is_bpe = np.array_equal(scores, scores.round())
        return cls(
            serialized=serialized,
            surfaces=pa.array(surfaces, pa.binary()),
            scores=scores,
            keys=keys,
            shifts=HASH_BASE ** lengths.astype(np.uint64),
            sorted_keys=np.append(keys[sorted_ids], ~np.uint64(0)),
            sorted_ids=np.append(sorted_ids, np.int32(-1)),
            directory=np.searchsorted(
                keys[sorted_ids] >> _DIRECTORY_SHIFT, range(1 << _DIRECTORY_BITS)
            ).astype(np.int32),
            inner_pairs=np.unique(pair_hashes(hashes)[is_inner]),
            longest=int(lengths[normal_ids].max()),
            unknown_id=model.unk_id(),
            byte_ids=np.array(byte_ids, np.int32),
            merges=(
                _merge_history({pieces[id]: id for id in normal_ids.tolist()}, scores)
                if is_bpe
                else None
            ),
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or -1 if absent. Few lookups need to probe past the directory slot."""
        lookup_keys = hashes.ravel()
        slots = self.directory.take((lookup_keys >> _DIRECTORY_SHIFT).view(np.int64))
        pending = np.flatnonzero(self.sorted_keys.take(slots) < lookup_keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self.sorted_keys[slots[pending]] < lookup_keys[pending]]
        return np.where(
            self.sorted_keys.take(slots) == lookup_keys, self.sorted_ids.take(slots), -1
        ).reshape(hashes.shape)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes the concatenated text of each pair as the same two pieces.

        Both merge histories are replayed together, lowest rank first, with ties going to the left piece. A pair
        fails if a merge across its boundary would take priority at any step.
        """
        merges = self.merges
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step = np.zeros(len(left), int)
        right_step = np.zeros(len(left), int)
        while len(pending):
            left_tail = merges.last[left, left_step]
            right_head = merges.first[right, right_step]
            merged_ids = self.find(
                self.keys[left_tail] * self.shifts[right_head] + self.keys[right_head]
            )
            boundary_rank = np.where(
                merged_ids >= 0, -self.scores[merged_ids], _NO_MERGE_RANK
            )
            left_rank = merges.ranks[left, left_step]
            right_rank = merges.ranks[right, right_step]
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_compatible[pending[is_merged]] = False
            is_active, advance_left = (
                ~is_merged & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK),
                left_rank <= right_rank,
            )
            state = (
                pending,
                left,
                right,
                left_step + advance_left,
                right_step + ~advance_left,
            )
            pending, left, right, left_step, right_step = (
                values[is_active] for values in state
            )
        return is_compatible

    def spell(self, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte-fallback ids for out-of-vocabulary characters, and each character's offset into them."""
        encoded = characters.astype(np.uint32).tobytes().decode("utf-32-le").encode()
        byte_lengths = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], characters, side="right"
        )
        return self.byte_ids[np.frombuffer(encoded, np.uint8)], lengths_to_offsets(
            byte_lengths
        )


def character_hashes(characters: np.ndarray) -> np.ndarray:
    """Hash each character. A string's hash is the polynomial in `HASH_BASE` with these as coefficients."""
    return mix_hashes(characters.astype(np.uint64) + np.uint64(1))


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each pair of adjacent characters."""
    return hashes[:-1] * HASH_BASE + hashes[1:]


def _merge_history(piece_to_id: dict[str, int], scores: np.ndarray) -> MergeHistory:
    shape = (len(scores), max(map(len, piece_to_id)))
    piece_ids = np.broadcast_to(np.arange(len(scores), dtype=np.int32)[:, None], shape)
    history = MergeHistory(
        np.full(shape, _NO_MERGE_RANK, np.float32), piece_ids.copy(), piece_ids.copy()
    )
    piece_to_rank = {piece: -scores[id] for piece, id in piece_to_id.items()}
    for piece, id in piece_to_id.items():
        parts = list(piece)
        for step in range(len(piece) - 1):
            rank, index = min(
                (piece_to_rank.get(a + b, _NO_MERGE_RANK), index)
                for index, (a, b) in enumerate(pairwise(parts))
            )
            if (
                rank == _NO_MERGE_RANK
                or not {parts[0], parts[-1]} <= piece_to_id.keys()
            ):
                raise ValueError(
                    f"No merges lead to the piece {piece!r}; user-defined symbols are not supported"
                )
            history.ranks[id, step] = rank
            history.first[id, step], history.last[id, step] = (
                piece_to_id[parts[0]],
                piece_to_id[parts[-1]],
            )
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return history
