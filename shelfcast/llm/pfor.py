"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in independently decodable blocks of 128. The block minimum is subtracted, and the residuals are
bit-packed at the width needed for a given percentile of them. Larger residuals are exceptions, whose high bits are
stored after the packed data. All integers are little-endian. The block layout is:

====================  ==========================================================
4 bytes               block minimum
1 byte                bit width
1 byte                number of exceptions
1 byte                size in bytes of each exception's high bits
16 bytes per bit      bit planes, lowest first: one bit from all 128 values
for each exception    position in the block (1 byte), then the high bits
====================  ==========================================================

The last block is padded by repeating the last value.
"""

from __future__ import annotations

import math

import numpy as np

from shelfcast.llm.batches import lengths_to_offsets

BLOCK_SIZE = 128

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("extra_bytes", "u1")]
)


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array and return the payload and the byte offset of each block."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), mode="edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    blocks -= minimum[:, None]
    width = _bit_length(
        sorted_blocks[:, max(1, math.ceil(BLOCK_SIZE * percentile / 100)) - 1] - minimum
    )
    extra_bytes = (_bit_length(sorted_blocks[:, -1] - minimum) - width + 7) // 8

    high_bits = blocks >> width[:, None].astype(np.uint32)
    block_idx, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_SIZE)
    high_bits = high_bits[block_idx, positions]
    n_exceptions = np.bincount(block_idx, minlength=len(blocks))

    header = np.rec.fromarrays(
        [minimum, width, n_exceptions, extra_bytes], dtype=_HEADER_DTYPE
    )
    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + _PLANE_BYTES * width + n_exceptions * (1 + extra_bytes)
    )
    payload = np.empty(offsets[-1], np.uint8)
    starts = offsets[:-1]
    _unaligned_view(payload, _HEADER_DTYPE)[starts] = header
    for bit in range(width.max()):
        planes = np.packbits(blocks & np.uint32(1 << bit) > 0, bitorder="little").view(
            f"V{_PLANE_BYTES}"
        )
        has_plane = width > bit
        _unaligned_view(payload, planes.dtype)[
            starts[has_plane] + _HEADER_DTYPE.itemsize + _PLANE_BYTES * bit
        ] = planes[has_plane]
    _, exception_offsets = _exception_starts(header, starts)
    payload[exception_offsets] = positions
    for byte in range(extra_bytes.max()):
        has_byte = extra_bytes[block_idx] > byte
        payload[exception_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte
        ).astype(np.uint8)
    return payload, starts


def decode(payload: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts``, which may be any non-empty subset of those from :func:`encode`."""
    header = _unaligned_view(payload, _HEADER_DTYPE)[starts]
    width = header["width"].astype(np.uint32)
    blocks = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for bit in range(width.max()):
        planes = np.zeros(len(starts), f"V{_PLANE_BYTES}")
        has_plane = width > bit
        planes[has_plane] = _unaligned_view(payload, planes.dtype)[
            starts[has_plane] + _HEADER_DTYPE.itemsize + _PLANE_BYTES * bit
        ]
        blocks |= np.unpackbits(planes.view(np.uint8), bitorder="little").reshape(
            -1, BLOCK_SIZE
        ) << np.uint32(bit)
    block_idx, exception_offsets = _exception_starts(header, starts)
    high_bits = np.zeros(len(block_idx), np.uint32)
    for byte in range(header["extra_bytes"].max()):
        has_byte = header["extra_bytes"][block_idx] > byte
        high_bits[has_byte] |= payload[
            exception_offsets[has_byte] + 1 + byte
        ] << np.uint32(8 * byte)
    blocks[block_idx, payload[exception_offsets]] |= high_bits << width[block_idx]
    return (blocks + header["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _unaligned_view(payload: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a view whose element ``i`` is the ``dtype`` value at byte offset ``i``."""
    return np.ndarray(len(payload) - dtype.itemsize + 1, dtype, payload, strides=(1,))


def _exception_starts(
    header: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and payload byte offset of each exception."""
    counts, width, extra_bytes = (
        header[name].astype(np.int64)
        for name in ("n_exceptions", "width", "extra_bytes")
    )
    block_idx = np.repeat(np.arange(len(starts)), counts)
    rank_in_block = np.arange(len(block_idx)) - lengths_to_offsets(counts)[block_idx]
    return block_idx, (starts + _HEADER_DTYPE.itemsize + _PLANE_BYTES * width)[
        block_idx
    ] + rank_in_block * (1 + extra_bytes[block_idx])
