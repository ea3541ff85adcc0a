"""Block codec for token ids, using a static range asymmetric numeral system (rANS).

Decoding a block requires only the shared frequency table. Ids are distributed round-robin across
`lanes` coders with 64-bit states, whose 32-bit words are interleaved in one stream. The ids are
split into chunks, each with a checkpoint from which decoding can start. All numbers are
little-endian:

    header       "RANS", table crc32, id count (8 bytes), lane count, steps per chunk, chunk count
    checkpoints  per chunk: word offset (8 bytes), crc32 of its ids, state of each lane
    words        the interleaved stream
"""

import struct
import zlib
from functools import cached_property

import numpy as np

from statmill.errors import LoadError

ID_DTYPE = np.dtype("<u4")

_MAGIC = b"RANS"
_HEADER_FORMAT = "<4sIQIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_WORD_DTYPE = np.dtype("<u4")
_WORD_BITS = 32
# States stay in [2^31, 2^63), so renormalization reads or writes at most one word.
_MIN_STATE = 1 << 31
_MAX_LANES = 1024
# A checkpoint costs 8 bytes per lane, or 1/8 bit per id at this interval.
_MAX_STEPS = 512
_SLOTS_PER_ID_BITS = 4


class FrequencyTable:
    """Token id frequencies, quantized to a power-of-two number of slots. Unseen ids have none."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.int64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.bits = int(self.frequencies.sum()).bit_length() - 1
        self.checksum = zlib.crc32(self.to_bytes())

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize the counts, giving every observed id at least one slot."""
        n_slots = 1 << max(len(counts).bit_length() + _SLOTS_PER_ID_BITS, 16)
        is_observed = counts > 0
        probabilities = counts / max(counts.sum(), 1)
        frequencies = (probabilities * (n_slots - is_observed.sum())).astype(
            np.int64
        ) + is_observed
        frequencies[counts.argmax()] += n_slots - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        return cls(np.frombuffer(data, _WORD_DTYPE))

    def to_bytes(self) -> bytes:
        return self.frequencies.astype(_WORD_DTYPE).tobytes()

    @cached_property
    def owners(self) -> np.ndarray:
        """Lookup table from slot to token id."""
        return np.repeat(
            np.arange(len(self.frequencies), dtype=ID_DTYPE), self.frequencies
        )


def encode(
    ids: np.ndarray, table: FrequencyTable, max_lanes: int = _MAX_LANES
) -> bytes:
    """Encode one or more ids, padding the last chunk with the most frequent id."""
    lanes = min(-(-len(ids) // _MAX_STEPS), max_lanes)
    n_chunks = -(-len(ids) // (lanes * _MAX_STEPS))
    n_steps = -(-len(ids) // (lanes * n_chunks))
    padded = np.full((n_chunks, n_steps, lanes), table.frequencies.argmax(), ID_DTYPE)
    padded.ravel()[: len(ids)] = ids
    checkpoints = np.zeros(n_chunks, _checkpoint_dtype(lanes))
    states = np.full(lanes, _MIN_STATE, np.int64)
    words = []
    n_words = 0
    # rANS is last-in, first-out, so encode in reverse to let the decoder run forwards.
    for chunk in reversed(range(n_chunks)):
        frequencies = table.frequencies[padded[chunk]]
        starts = table.starts[padded[chunk]]
        if not frequencies.all():
            raise ValueError("The frequency table has no slot for one of the ids")
        for frequency, start in zip(frequencies[::-1], starts[::-1]):
            (renorm_lanes,) = (states >> (63 - table.bits) >= frequency).nonzero()
            renorm_states = states[renorm_lanes]
            words.append(renorm_states.astype(_WORD_DTYPE))
            n_words += len(renorm_lanes)
            states[renorm_lanes] = renorm_states >> _WORD_BITS
            quotients, remainders = np.divmod(states, frequency)
            states = (quotients << table.bits) + remainders + start
        checkpoints[chunk] = n_words, zlib.crc32(padded[chunk]), states
    checkpoints["word"] = n_words - checkpoints["word"]
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, table.checksum, len(ids), lanes, n_steps, n_chunks
    )
    return header + checkpoints.tobytes() + np.concatenate(words[::-1]).tobytes()


def decode(
    block: bytes, table: FrequencyTable, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Decode the block's ids from `start` to `end` (exclusive) and verify their checksums.

    Only the chunks covering that range are decoded, in one vectorized pass from their checkpoints.
    """
    magic, table_checksum, n_ids, lanes, n_steps, n_chunks = struct.unpack_from(
        _HEADER_FORMAT, block
    )
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise LoadError("A token block was not written with this frequency table")
    end = n_ids if end is None else min(end, n_ids)
    chunk_size = lanes * n_steps
    checkpoints = np.frombuffer(
        block, _checkpoint_dtype(lanes), n_chunks, _HEADER_BYTES
    )
    words = np.frombuffer(block, _WORD_DTYPE, offset=_HEADER_BYTES + checkpoints.nbytes)
    checkpoints = checkpoints[start // chunk_size : -(-end // chunk_size)]

    states = checkpoints["states"].flatten()
    word_offsets = checkpoints["word"].copy()
    lane_offsets = np.arange(len(checkpoints) + 1) * lanes
    ids = np.empty((len(checkpoints), n_steps, lanes), ID_DTYPE)
    for step in range(n_steps):
        slots = states & ((1 << table.bits) - 1)
        symbols = table.owners.take(slots)
        ids[:, step] = symbols.reshape(-1, lanes)
        symbols = symbols.astype(np.intp)
        states = table.frequencies.take(symbols) * (states >> table.bits) + slots
        states -= table.starts.take(symbols)
        (renorm_lanes,) = (states < _MIN_STATE).nonzero()
        renorm_offsets = renorm_lanes.searchsorted(lane_offsets)
        renorm_counts = renorm_offsets[1:] - renorm_offsets[:-1]
        word_indices = (word_offsets - renorm_offsets[:-1]).repeat(
            renorm_counts
        ) + np.arange(len(renorm_lanes))
        states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | words.take(
            word_indices, mode="clip"
        )
        word_offsets += renorm_counts
    if [zlib.crc32(chunk) for chunk in ids] != checkpoints["checksum"].tolist():
        raise LoadError("The ids of a token block do not match their checksum")
    return ids.ravel()[start % chunk_size :][: end - start]


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("word", "<i8"), ("checksum", "<u4"), ("states", "<i8", (lanes,))])
