"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit ids (Zukowski et al., 2006).

Each block stores 256 ids as offsets from the block minimum. The layout is little-endian:

    minimum (4 bytes) | width | exceptions | high bytes (1 byte each)
    the low `width` bits of every id, first id in the lowest bits (32 * width bytes)
    per exception: its position (1 byte) and its remaining bits (`high bytes` bytes)
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from blotter.llm.batches import sizes_to_offsets, concat_ranges

IDS_PER_BLOCK = 256

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high", "u1")]
)

# A group of 32 ids packs into a whole number of 32-bit words at any bit width.
_WORD_BITS = 32


def encode_blocks(ids: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode ids into blocks and return the encoded bytes and the size of each block.

    The final block is padded by repeating the last id. Each block uses the smallest bit width that
    fits `percentile` per cent of its ids.
    """
    values = np.pad(ids.astype(np.uint32), (0, -len(ids) % IDS_PER_BLOCK), "edge")
    values = values.reshape(-1, IDS_PER_BLOCK)
    headers = np.zeros(len(values), _HEADER_DTYPE)
    headers["minimum"] = values.min(axis=1)
    values -= headers["minimum"][:, None]
    rank = math.ceil(IDS_PER_BLOCK * percentile / 100) - 1
    headers["width"] = _bit_length(np.partition(values, rank, axis=1)[:, rank])
    max_packed = ((1 << headers["width"].astype(np.int64)) - 1).astype(np.uint32)[
        :, None
    ]
    block_indices, positions = np.divmod(
        np.flatnonzero(values > max_packed), IDS_PER_BLOCK
    )
    headers["exceptions"] = np.bincount(block_indices, minlength=len(values))
    headers["high"] = (_bit_length(values.max(axis=1)) - headers["width"] + 7) // 8

    sizes = _patches_offset(headers) + headers["exceptions"] * (
        headers["high"].astype(int) + 1
    )
    starts = sizes_to_offsets(sizes)[:-1]
    data = np.empty(sizes.sum(), np.uint8)
    _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(values), -1)
    for width in np.unique(headers["width"][headers["width"] > 0]).tolist():
        has_width = headers["width"] == width
        packed = _pack_bits(values[has_width] & max_packed[has_width], width)
        _sliding_windows(data, packed.shape[1])[
            starts[has_width] + _HEADER_DTYPE.itemsize
        ] = packed

    patch_offsets = _patch_starts(headers, starts, block_indices)
    data[patch_offsets] = positions
    high_bits = values[block_indices, positions] >> headers["width"][block_indices]
    for byte in range(headers["high"].max()):
        has_byte = headers["high"][block_indices] > byte
        data[patch_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte
        ) & 0xFF
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets and return their ids."""
    headers = (
        _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    values = np.zeros((len(starts), IDS_PER_BLOCK), np.uint32)
    for width in np.unique(headers["width"][headers["width"] > 0]).tolist():
        has_width = headers["width"] == width
        packed = _sliding_windows(data, IDS_PER_BLOCK * width // 8)[
            starts[has_width] + _HEADER_DTYPE.itemsize
        ]
        values[has_width] = _unpack_bits(packed, width)

    block_indices = np.repeat(np.arange(len(starts)), headers["exceptions"])
    patch_offsets = _patch_starts(headers, starts, block_indices)
    high_bits = np.zeros(len(block_indices), np.uint32)
    for byte in range(headers["high"].max()):
        has_byte = headers["high"][block_indices] > byte
        high_bits[has_byte] |= (
            data[patch_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    values[block_indices, data[patch_offsets]] |= (
        high_bits << headers["width"][block_indices]
    )
    values += headers["minimum"][:, None]
    return values.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view in which row `i` holds the `size` bytes starting at offset `i`."""
    return sliding_window_view(data, size, writeable=data.flags.writeable)


def _patches_offset(headers: np.ndarray) -> np.ndarray:
    return _HEADER_DTYPE.itemsize + headers["width"].astype(np.int64) * (
        IDS_PER_BLOCK // 8
    )


def _patch_starts(
    headers: np.ndarray, starts: np.ndarray, block_indices: np.ndarray
) -> np.ndarray:
    """Return the byte offset of each exception, given their block indices in ascending order."""
    patch_indices = concat_ranges(
        np.zeros(len(headers), np.int64), headers["exceptions"]
    )
    return (starts + _patches_offset(headers))[block_indices] + patch_indices * (
        headers["high"][block_indices] + 1
    )


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    lanes = values.reshape(-1, _WORD_BITS).T.copy()
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * width, _WORD_BITS)
        words[word_index] |= lane << shift
        if shift + width > _WORD_BITS:
            words[word_index + 1] |= lane >> (_WORD_BITS - shift)
    return words.T.copy().view(np.uint8).reshape(len(values), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.view("<u4").reshape(-1, width).T.copy()
    lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
    for lane_index in range(_WORD_BITS):
        word_index, shift = divmod(lane_index * width, _WORD_BITS)
        lanes[lane_index] = words[word_index] >> shift
        if shift + width > _WORD_BITS:
            lanes[lane_index] |= words[word_index + 1] << (_WORD_BITS - shift)
    lanes &= (1 << width) - 1
    return lanes.T.reshape(-1, IDS_PER_BLOCK)
