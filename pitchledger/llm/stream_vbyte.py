"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, using two bits per integer. Each control byte describes
four integers, and a lookup table maps it to a mask of which of their sixteen bytes are stored.
"""

import numpy as np

GROUP = 4
_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_DATA_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
# Number of data bytes for each control byte value.
DATA_BYTES = _LENGTHS.sum(axis=1).astype(np.uint8)


def count_control_bytes(counts: np.ndarray) -> np.ndarray:
    """Return the number of control bytes needed to encode each count of integers."""
    return (counts + GROUP - 1) // GROUP


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as control bytes and data bytes. The input length must be a multiple of four."""
    groups = np.ascontiguousarray(values, "<u4").reshape(-1, GROUP)
    length_codes = sum((groups >= 256**length).view(np.uint8) for length in (1, 2, 3))
    control = sum(length_codes[:, i] << shift for i, shift in enumerate(_SHIFTS))
    return control, groups.view(np.uint8).ravel().compress(
        _DATA_BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the control bytes and data bytes from `encode` back into integers."""
    expanded = np.zeros(16 * len(control), np.uint8)
    expanded[np.flatnonzero(_DATA_BYTE_MASKS.take(control, axis=0))] = data
    return expanded.view("<u4")
