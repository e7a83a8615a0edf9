"""Row bitsets, used to evaluate a tree split for 64 rows per machine word."""

from collections.abc import Iterator

import numpy as np

# Delta-swap masks for transposing an 8x8 bit matrix, keyed by the distance between the rows that swap bits.
BIT_SWAP_MASKS = {4: 0x0F0F0F0F0F0F0F0F, 2: 0x3333333333333333, 1: 0x5555555555555555}


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into a bitset, zero-padded to whole 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8)), np.uint64)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def iter_bit_planes(bitsets: np.ndarray) -> Iterator[np.ndarray]:
    """Given disjoint bitsets, yield the bit planes of each row's bitset index, lowest bit first. Mutates `bitsets`."""
    while len(bitsets) > 1:
        bitsets, odd = bitsets[::2], bitsets[1::2]
        yield np.bitwise_or.reduce(odd)
        bitsets[1 : len(odd)] |= odd[1:]


def bit_planes_to_bytes(planes: np.ndarray) -> np.ndarray:
    """Transpose eight bit planes into one byte per row, in place. The byte for row 8 * i + j is at [j, i]."""
    for shift, mask in BIT_SWAP_MASKS.items():
        for low, high in planes.reshape(4 // shift, 2, -1):
            delta = low >> shift
            delta ^= high
            delta &= mask
            high ^= delta
            delta <<= shift
            low ^= delta
    return planes.view(np.uint8)
