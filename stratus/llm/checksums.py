"""CRC-32 of many spans of bytes at once, from tables of what a byte adds at its distance from the end.

CRC-32 is linear: apart from a constant for the span's length, a checksum is the exclusive or
of what each byte would give on its own, followed by zeros. Spans longer than the tables are
cut into blocks, and neighbouring blocks are folded together until one is left.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 64

_POLYNOMIAL = 0xEDB88320


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    return table


def _position_table() -> np.ndarray:
    """What every byte (column) adds when so many bytes (row) follow it."""
    rows = [_byte_table()]
    for _ in range(BLOCK - 1):
        rows.append((rows[-1] >> 8) ^ rows[0][rows[-1] & 0xFF])
    return np.stack(rows)


_ADDS = _position_table().ravel()
_ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def _moved(sums: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Sums after some zero bytes; ``by`` says what each byte of a sum becomes then."""
    return by[0, sums & 0xFF] ^ by[1, (sums >> 8) & 0xFF] ^ by[2, (sums >> 16) & 0xFF] ^ by[3, sums >> 24]


def _block_of_zeros() -> np.ndarray:
    """What every value (column) of each byte (row) of a sum becomes after ``BLOCK`` zero bytes."""
    table = _ADDS.reshape(BLOCK, 256)
    return np.stack([table[BLOCK - 1 - byte] for byte in range(4)])


def _folded(sums: np.ndarray, blocks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of spans from the sums of their blocks, which are listed from the last to the first."""
    by = _block_of_zeros()
    while len(blocks) and blocks.max() > 1:
        first = np.cumsum(blocks) - blocks
        half = (blocks + 1) // 2
        place = np.arange(half.sum()) - np.repeat(np.cumsum(half) - half, half)
        right = np.repeat(first, half) + 2 * place
        paired = 2 * place + 1 < np.repeat(blocks, half)
        left = np.where(paired, sums[np.minimum(right + 1, len(sums) - 1)], np.uint32(0))
        sums, blocks, by = sums[right] ^ _moved(left, by), half, _moved(by, by)
    return sums ^ np.array([zlib.crc32(b"\0" * n) for n in lengths.tolist()], np.uint32)


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every span ``data[start:end]``. Spans may overlap; an empty one gives 0."""
    lengths = ends - starts
    blocks = np.maximum(-(-lengths // BLOCK), 1)
    total = int(blocks.sum())
    if not total:
        return np.zeros(0, np.uint32)
    if total == len(starts):
        begin, end = starts, ends
    else:
        place = np.arange(total) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        end = np.repeat(ends, blocks) - place * BLOCK
        begin = np.maximum(end - BLOCK, np.repeat(starts, blocks))
    size = end - begin
    own = np.cumsum(size)
    place = np.arange(own[-1]) - np.repeat(own - size, size)
    letters = data[np.repeat(begin, size) + place].astype(np.int64)
    adds = np.append(_ADDS[(np.repeat(size, size) - 1 - place) * 256 + letters], np.uint32(0))
    sums = np.bitwise_xor.reduceat(adds, own - size)
    sums[size == 0] = 0
    if total == len(starts):
        return sums ^ _ZEROS[lengths]
    checks = np.zeros(len(starts), np.uint32)
    long = blocks > 1
    first = np.cumsum(blocks) - blocks
    checks[~long] = sums[first[~long]] ^ _ZEROS[lengths[~long]]
    checks[long] = _folded(sums[np.repeat(long, blocks)], blocks[long], lengths[long])
    return checks
