"""An adaptive context-mixing range coder for one block of token ids.

A block is split into lanes of consecutive ids. Each lane has its own range coder, and all lanes advance in lockstep
under a shared model, so each step is vectorised. The model is reset for every block and uses integers only.

Layout, in little-endian 32-bit words: the magic ``CMR1``, vocabulary size, number of ids, number of lanes, CRC-32 of
the ids, the length of each lane, the lanes, and the CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from curbline.llm import arrays
from curbline.llm.pieces import ID_TYPE

MAX_VOCABULARY = 2**19

_HEADER = struct.Struct("<4sIIII")
_MAGIC = b"CMR1"
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 7
_PAIR_BITS = 17
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_FULL_RANGE = 2**63 - 1
_LOW_RANGE = 2**31
_WORD = 2**32 - 1
_MIN_LANE_IDS = 512
_MAX_LANES = 4096
_MAX_STEPS_UNLEARNT = 128


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or has an unrecognised format."""


def _look_up(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return table.take(indices, axis=-1, mode="clip")


class _ContextMixingModel:
    """Mixes three predictions of the next token id.

    Order 0 uses token frequencies. Orders 1 and 2 each predict the id that recently followed the same one or two ids,
    with a confidence from 0 to 3. Mixing weights are learned for each combination of confidence and agreement.
    """

    def __init__(self, vocab_size: int, num_lanes: int):
        self._vocabulary, self._steps = vocab_size, 0
        self._all_ids = np.arange(vocab_size, dtype=np.min_scalar_type(vocab_size))
        self._slots = np.zeros(vocab_size + 2**_PAIR_BITS, np.int32)
        self._contexts = np.array([[0], [vocab_size]]).repeat(num_lanes, axis=1)
        self._counts = np.zeros(vocab_size, np.int64)
        self._outcomes = np.zeros((32, 4), np.int64)
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._rebuild()

    def _rebuild(self) -> None:
        spare_mass = 2**_FREQUENCY_BITS - self._vocabulary
        counts = 64 * self._counts + 1
        # Intervals fit in 32 bits, and the smaller dtype keeps the tables in the CPU cache.
        self._frequencies = (1 + counts * spare_mass // counts.sum()).astype(np.int32)
        self._starts = arrays.lengths_to_offsets(self._frequencies).astype(np.int32)
        self._id_at: np.ndarray | None = None
        totals = self._outcomes.sum(axis=1) + 2
        hits = np.stack([self._outcomes[:, 1], self._outcomes[:, 2:].sum(axis=1)])
        weights = hits * (2**_WEIGHT_BITS - 1) // totals
        self._mix = np.vstack(
            [2**_WEIGHT_BITS - weights.sum(axis=0), weights << _FREQUENCY_BITS]
        ).astype(np.int32)

    def predict(self) -> None:
        """Compute the next-token distribution for every lane."""
        self._held = _look_up(self._slots, self._contexts)
        self._guesses, self._trust = self._held >> 2, self._held.astype(np.uint8) & 3
        self._state = (
            self._trust[0] << 3
            | self._trust[1] << 1
            | (self._guesses[0] == self._guesses[1])
        )
        mix = _look_up(self._mix, self._state)
        self._scale, self._masses = mix[0], mix[1:]

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``targets``."""
        if self._id_at is None:
            self._id_at = self._all_ids.repeat(self._frequencies)
        starts = self._scale * _look_up(self._starts, self._guesses)
        swapped = self._guesses[1] < self._guesses[0]
        starts[0] += self._masses[1] * swapped
        starts[1] += self._masses[0] * ~swapped
        mass_below = np.minimum(np.maximum(targets - starts, 0), self._masses)
        return _look_up(
            self._id_at,
            ((targets - mass_below[0] - mass_below[1]) / self._scale).astype(np.intp),
        )

    def accept(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's current interval, and update the model with the ids."""
        hit = self._guesses == ids
        indices = ids.astype(np.intp)
        mass_below = self._masses * (self._guesses < ids)
        hit_mass = self._masses * hit
        start = (
            self._scale * _look_up(self._starts, indices)
            + mass_below[0]
            + mass_below[1]
        )
        width = (
            self._scale * _look_up(self._frequencies, indices)
            + hit_mass[0]
            + hit_mass[1]
        )

        # A hit increments confidence and a miss decrements it. A miss at zero replaces the prediction with the id.
        confident = self._trust > 0
        delta = (hit & (self._trust < 3)).view(np.int8) - (~hit & confident).view(
            np.int8
        )
        self._slots.put(
            self._contexts,
            self._held + delta + ((ids << 2) - self._held) * ~(hit | confident),
            "clip",
        )
        self._contexts[1] = (
            self._contexts[0] * 40_503 + indices & 2**_PAIR_BITS - 1
        ) + self._vocabulary
        self._contexts[0] = indices
        self._recent.append(
            (ids, self._state << 2 | hit[1].view(np.uint8) << 1 | hit[0])
        )
        self._steps += 1
        if self._steps & self._steps - 1 == 0 or self._steps % _MAX_STEPS_UNLEARNT == 0:
            recent_ids, outcomes = map(np.concatenate, zip(*self._recent))
            self._counts += np.bincount(
                recent_ids.compress(outcomes & 3 == 0), minlength=self._vocabulary
            )
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(self._outcomes.shape)
            self._recent = []
            self._rebuild()
        return start, width


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress ids in the range ``[0, vocab_size)`` into a self-contained block."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    if not 0 < vocab_size <= MAX_VOCABULARY or ids.max(initial=0) >= vocab_size:
        raise ValueError(
            f"ids must lie below the vocabulary size, which can be {MAX_VOCABULARY} at most"
        )
    num_lanes = min(max(len(ids) // _MIN_LANE_IDS, 1), _MAX_LANES)
    num_steps = -(-len(ids) // num_lanes)
    padded = np.zeros(num_lanes * num_steps, np.int32)
    padded[: len(ids)] = ids

    # A lane's code is the sum of the increments between renormalisation shifts. Carries are propagated at the end.
    model = _ContextMixingModel(vocab_size, num_lanes)
    sums = np.zeros((num_lanes, num_steps + 2), np.int64)
    low = np.zeros(num_lanes, np.int64)
    span = np.full(num_lanes, _FULL_RANGE)
    shifts = np.zeros(num_lanes, np.int64)
    for step_ids in np.ascontiguousarray(padded.reshape(num_lanes, num_steps).T):
        model.predict()
        start, width = model.accept(step_ids)
        unit = span >> _TOTAL_BITS
        low += unit * start
        span = unit * width
        renorm_lanes = np.flatnonzero(span < _LOW_RANGE)
        sums.put(renorm_lanes * sums.shape[1] + shifts[renorm_lanes], low[renorm_lanes])
        shifts[renorm_lanes] += 1
        low[renorm_lanes] = 0
        span[renorm_lanes] <<= 32
    sums[np.arange(num_lanes), shifts] = low
    sums = sums[np.arange(num_steps + 2) < shifts[:, None] + 2]
    words = sums >> 32
    words[1:] += sums[:-1] & _WORD
    while (carries := words >> 32).any():
        words &= _WORD
        words[:-1] += carries[1:]

    header = _HEADER.pack(_MAGIC, vocab_size, len(ids), num_lanes, zlib.crc32(ids))
    block = header + np.concatenate([shifts + 2, words]).astype("<u4").tobytes()
    return block + struct.pack("<I", zlib.crc32(block))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises :class:`CorruptBlockError` if either checksum does not match."""
    if not block.startswith(_MAGIC) or block[-4:] != struct.pack(
        "<I", zlib.crc32(block[:-4])
    ):
        raise CorruptBlockError("the bytes of a token block do not match its checksum")
    _, vocab_size, num_ids, num_lanes, checksum = _HEADER.unpack_from(block)
    lengths, words = np.split(
        np.frombuffer(block, "<u4", offset=_HEADER.size), [num_lanes]
    )
    position = arrays.lengths_to_offsets(lengths)[:-1] + 2
    code = words[position - 2].astype(np.int64) << 32 | words[position - 1]
    span = np.full(num_lanes, _FULL_RANGE)
    model = _ContextMixingModel(vocab_size, num_lanes)
    decoded = np.empty((-(-num_ids // num_lanes), num_lanes), np.int32)
    for step_ids in decoded:
        model.predict()
        unit = span >> _TOTAL_BITS
        step_ids[:] = model.find((code // unit).astype(np.int32))
        start, width = model.accept(step_ids)
        code -= unit * start
        span = unit * width
        renorm_lanes = np.flatnonzero(span < _LOW_RANGE)
        code[renorm_lanes] = code[renorm_lanes] << 32 | words.take(
            position[renorm_lanes], mode="clip"
        )
        position[renorm_lanes] += 1
        span[renorm_lanes] <<= 32
    ids = decoded.T.ravel()[:num_ids].astype(ID_TYPE)
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the ids of a token block do not match their checksum")
    return ids
