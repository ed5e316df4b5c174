"""Stream VByte (Lemire et al., 2018): variable-length integer encoding with separate control and data streams.

A 32-bit value takes one to four little-endian data bytes. Each control byte holds the lengths of four values, two bits
each, least significant first. Data bytes have no continuation bits, so lookup tables indexed by control byte can locate
all values in one vectorized pass.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup tables indexed by control byte: the byte length, offset within the group, and bit mask of its four values.
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_USED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return -(-count // 4)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned ``values`` as control bytes and data bytes, zero-padding to a multiple of four values."""
    groups = np.zeros((control_size(len(values)), 4), "<u4")
    groups.reshape(-1)[: len(values)] = values
    length_codes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(
        length_codes[:, index] << shift for index, shift in enumerate(_SHIFTS)
    )
    data = np.compress(
        _USED_BYTES.take(control, axis=0).reshape(-1), groups.view(np.uint8)
    )
    return control.tobytes(), data.tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values from the output of :func:`encode`."""
    codes = np.frombuffer(control, np.uint8)
    group_sizes = _GROUP_BYTES.take(codes)
    if len(codes) != control_size(count) or group_sizes.sum() != len(data):
        raise ValueError("the control bytes don't match the data")
    starts = _STARTS.take(codes, axis=0)
    starts += (np.cumsum(group_sizes) - group_sizes)[:, None]
    unaligned_words = np.ndarray(len(data), "<u4", data + bytes(3), strides=1)
    return (unaligned_words.take(starts) & _MASKS.take(codes, axis=0)).reshape(-1)[
        :count
    ]
