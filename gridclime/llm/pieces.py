"""SentencePiece encoding (using batched Viterbi) and decoding.

The distinct words in a batch are grouped by length, and words of the same length advance through the lattice
together. At each position, the hashes of the substrings ending there are looked up in the sorted piece keys, and
a single `argmax` across all words selects the backpointers.

In a unigram model, a path's score is the sum of its pieces' log probabilities. BPE scores are merge ranks, and
optimising their sum does not reproduce BPE. Instead, the BPE encoding is the unique path on which every adjacent
pair of pieces re-encodes to the same pair (Berglund and van der Merwe, 2023). All other transitions therefore
score negative infinity, and the ids match the SentencePiece library for both model types.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from gridclime.llm.frames import batched_function
from gridclime.llm.piece_vocabulary import (
    SPACE_MARK,
    PieceVocabulary,
    character_hashes,
    pair_hashes,
)
from gridclime.llm.words import (
    HASH_BASE,
    TokenizedTexts,
    to_list_array,
    code_points,
    join_runs,
    lengths_to_offsets,
)

_PAIR_CACHE_SIZE = 1_048_573
_WORD_CACHE_BYTES = 6 << 20


def encode(text: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Encode text as piece ids, without truncation or BOS/EOS tokens.

    Returns null for null input and an empty array for empty text. Tied merges are applied leftmost first.
    """
    return batched_function(PieceCodec(vocabulary).encode, "array<int>")(text)


def decode(ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode piece ids to the model's normalised form of the original text. Returns null for null input.

    Control ids are skipped, null or out-of-range ids decode to the unknown token, and invalid UTF-8 becomes U+FFFD.
    """
    return batched_function(PieceCodec(vocabulary).decode, "string")(ids)


def encode_with_round_trip_check(
    text: Column | str, vocabulary: PieceVocabulary
) -> Column:
    """Return a struct of `token_ids` and `round_trip` (whether they decode to the input), computed in one pass."""
    return batched_function(
        PieceCodec(vocabulary).round_trip,
        "struct<token_ids array<int>, round_trip boolean>",
    )(text)


class PieceCodec:
    """Encodes and decodes Arrow arrays. Each task has its own instance, with bounded word and transition caches."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self._normalize = SentencePieceProcessor(
            model_proto=vocabulary.serialized
        ).normalize
        self._pairs = np.full(_PAIR_CACHE_SIZE, -1, np.int64)
        self._answers = np.zeros(_PAIR_CACHE_SIZE, bool)
        self._known = pa.record_batch(
            {
                "word": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.int32())),
            }
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.vocabulary,)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        words = self._words(
            pa.array(
                [self._normalize(text or "") for text in texts.to_pylist()], pa.string()
            )
        )
        ids_per_word = self._ids_of(words.distinct).take(words.codes)
        ids = ids_per_word.flatten().to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[words.offsets]
        if len(self.vocabulary.byte_ids) == 0:
            ids, offsets = _collapse_unknown_runs(
                ids, offsets, self.vocabulary.unknown_id
            )
        return to_list_array(ids, offsets, texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        vocabulary = self.vocabulary
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown_id
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        dummy_prefix = b" " * self._normalize("a").startswith(SPACE_MARK)
        encoded = join_runs(vocabulary.surfaces.take(ids), offsets, "").to_pylist()
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace") for text in encoded
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return each text's piece ids and whether they decode to the original text."""
        ids = self.encode(texts)
        is_lossless = pc.equal(self.decode(ids), texts).fill_null(True)
        return pa.StructArray.from_arrays(
            [ids, is_lossless], ["token_ids", "round_trip"]
        )

    def _words(self, normalized: pa.Array) -> TokenizedTexts:
        """Split before each space marker, unless a piece joins it to the preceding character."""
        characters, _ = code_points(normalized)
        prev_chars = characters[np.flatnonzero(characters == ord(SPACE_MARK)) - 1]
        is_joined = self._is_inner(
            character_hashes(prev_chars) * HASH_BASE
            + character_hashes(np.array([ord(SPACE_MARK)]))
        )

        offsets = lengths_to_offsets(pc.binary_length(normalized).to_numpy())
        data = normalized.buffers()[2]
        encoded, (first, second, third) = (
            np.frombuffer(data, np.uint8, offsets[-1]),
            SPACE_MARK.encode(),
        )
        marker_offsets = np.flatnonzero(
            (encoded[:-2] == first) & (encoded[1:-1] == second) & (encoded[2:] == third)
        )
        is_word_start = np.zeros(len(encoded) + 1, bool)
        is_word_start[marker_offsets[~is_joined]] = is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data
        )
        return TokenizedTexts.encode(words, np.searchsorted(word_offsets, offsets))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_indices = (
            pc.index_in(words, self._known["word"]).fill_null(-1).to_numpy().copy()
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(uncached_words)
        )
        new_entries = pa.record_batch(
            {
                "word": uncached_words,
                "ids": to_list_array(*self._encode_words(uncached_words)),
            }
        )
        updated_cache = pa.concat_batches([self._known, new_entries])
        if updated_cache["word"].nbytes <= _WORD_CACHE_BYTES:
            self._known = updated_cache
        return updated_cache["ids"].take(cache_indices)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids of all words, and each word's offset into them."""
        vocabulary = self.vocabulary
        characters, offsets = code_points(words)
        hashes = character_hashes(characters)
        # Splitting at boundaries no piece can span preserves the result and keeps segments short in unspaced text.
        is_boundary = np.ones(len(characters) + 1, bool)
        is_boundary[1:-1] = ~self._is_inner(pair_hashes(hashes))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)

        ids_by_end = np.empty(len(characters), np.int32)
        for length in np.flatnonzero(np.bincount(lengths)):
            positions = starts[lengths == length, None] + np.arange(length)
            ids_by_end[positions] = self._viterbi(hashes[positions])

        counts = (ids_by_end >= 0).astype(np.int64)
        if len(vocabulary.byte_ids) == 0:
            return ids_by_end[ids_by_end >= 0], lengths_to_offsets(counts)[offsets]
        is_unknown = ids_by_end == vocabulary.unknown_id
        byte_ids, byte_offsets = vocabulary.spell(characters[is_unknown])
        counts[is_unknown] = np.diff(byte_offsets)
        ids = np.repeat(ids_by_end, counts)
        ids[np.repeat(is_unknown, counts)] = byte_ids
        return ids, lengths_to_offsets(counts)[offsets]

    def _viterbi(self, hashes: np.ndarray) -> np.ndarray:
        """Segment equal-length words, returning the id of the piece ending at each (word, position), or -1."""
        vocabulary = self.vocabulary
        num_words, length = hashes.shape
        all_rows = np.arange(num_words)
        best_scores = np.zeros((num_words, length + 1))
        last_id, last_length = np.zeros((2, num_words, length + 1), np.int32)
        suffix_hashes = np.zeros(
            (num_words, min(length, vocabulary.longest) + 1), np.uint64
        )

        for end in range(1, length + 1):
            # Candidate column `k` corresponds to the substring of length `k + 1` ending at this position.
            max_length = min(end, vocabulary.longest)
            suffix_hashes[:, 1 : max_length + 1] = (
                suffix_hashes[:, :max_length] * HASH_BASE + hashes[:, end - 1, None]
            )
            ids = vocabulary.find(suffix_hashes[:, 1 : max_length + 1])
            ids[ids[:, 0] < 0, 0] = vocabulary.unknown_id
            path_scores = np.where(
                ids >= 0,
                best_scores[:, end - max_length : end][:, ::-1]
                + vocabulary.scores[ids],
                -np.inf,
            )
            if vocabulary.merges is not None:
                rows, k = np.nonzero(path_scores[:, : end - 1] > -np.inf)
                is_invalid = ~self._stay_apart(last_id[rows, end - 1 - k], ids[rows, k])
                path_scores[rows[is_invalid], k[is_invalid]] = -np.inf
            best_k = path_scores.argmax(axis=1)
            best_scores[:, end], last_id[:, end] = (
                path_scores[all_rows, best_k],
                ids[all_rows, best_k],
            )
            last_length[:, end] = best_k + 1

        path = np.full((num_words, length), -1, np.int32)
        rows = all_rows
        end = np.full(num_words, length)
        while len(rows):
            path[rows, end - 1] = last_id[rows, end]
            end = end - last_length[rows, end]
            rows, end = rows[end > 0], end[end > 0]
        return path

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Call `PieceVocabulary.stay_apart` through a direct-mapped cache."""
        vocab_size = len(self.vocabulary.scores)
        pair_keys = left.astype(np.int64) * vocab_size + right
        slots = pair_keys % _PAIR_CACHE_SIZE
        is_compatible = self._answers[slots]
        is_miss = self._pairs[slots] != pair_keys
        if is_miss.any():
            new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            new_results = self.vocabulary.stay_apart(*np.divmod(new_keys, vocab_size))
            is_compatible[is_miss] = new_results[inverse]
            (
                self._pairs[new_keys % _PAIR_CACHE_SIZE],
                self._answers[new_keys % _PAIR_CACHE_SIZE],
            ) = (new_keys, new_results)
        return is_compatible

    def _is_inner(self, pairs: np.ndarray) -> np.ndarray:
        return pc.is_in(
            pa.array(pairs), pa.array(self.vocabulary.inner_pairs)
        ).to_numpy(zero_copy_only=False)


def _collapse_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown ids within each text into one, for models without byte fallback."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unknown_id) | (ids[:-1] != unknown_id)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[offsets]
