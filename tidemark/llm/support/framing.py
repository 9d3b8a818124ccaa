"""Encode and decode length-delimited records using TFRecord framing.

A frame consists of the payload length (8 bytes), the length checksum (4 bytes), the payload and
the payload checksum (4 bytes). Integers are little-endian, and checksums are masked CRC-32C.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

from tidemark.llm.support.words import sizes_to_offsets

# The reflected CRC-32C polynomial, the four-byte prefix that takes the CRC register from all zeros
# to all ones, and the masking constant that TFRecord adds to the rotated checksum.
_POLYNOMIAL = 0x82F63B78
_CRC_INIT_BYTES = bytes.fromhex("54641f64")
_MASK_DELTA = 0xA282EAD8

_LANE_DOUBLINGS = 4
_LANE_BYTES = 4 << _LANE_DOUBLINGS


class CorruptRecordError(ValueError):
    """Raised when a record's length or checksums do not match its content."""


def encode_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a TFRecord frame."""
    lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
    return list(
        map(
            b"".join,
            zip(lengths, _masked_crc32c(lengths), payloads, _masked_crc32c(payloads)),
        )
    )


def decode_records(records: Sequence[bytes], source: str) -> list[bytes]:
    """Validate the records read from ``source`` and return their payloads."""
    payloads = [record[12:-4] for record in records]
    if encode_records(payloads) != list(records):
        raise CorruptRecordError(f"{source} has a damaged record")
    return payloads


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    CRCs are linear, so messages are split into short lanes whose CRCs are computed in a vectorized
    pass. Each lane's CRC is then advanced past the message's remaining lanes, and the results are
    XORed together per message.
    """
    padded = [
        bytes(-(len(message) + 4) % _LANE_BYTES) + _CRC_INIT_BYTES + message
        for message in messages
    ]
    lane_offsets = sizes_to_offsets([len(message) // _LANE_BYTES for message in padded])
    lanes = np.frombuffer(b"".join(padded), "<u4").reshape(-1, _LANE_BYTES // 4)
    checksums = np.zeros(len(lanes), np.uint32)
    for column in lanes.T:
        checksums = _advance_crc(checksums ^ column, 0)
    remaining_lanes = (
        np.repeat(lane_offsets[1:], np.diff(lane_offsets)) - np.arange(len(lanes)) - 1
    )
    for bit in range(int(remaining_lanes.max(initial=0)).bit_length()):
        lane_indices = np.flatnonzero(remaining_lanes >> bit & 1)
        checksums[lane_indices] = _advance_crc(
            checksums[lane_indices], _LANE_DOUBLINGS + bit
        )
    return ~np.bitwise_xor.reduceat(checksums, lane_offsets[:-1])


def _masked_crc32c(messages: Sequence[bytes]) -> list[bytes]:
    checksums = crc32c(messages)
    masked = (checksums >> 15 | checksums << 17) + np.uint32(_MASK_DELTA)
    return [value.to_bytes(4, "little") for value in masked.tolist()]


def _advance_crc(registers: np.ndarray, doublings: int) -> np.ndarray:
    """Advance the CRC registers by ``4 << doublings`` zero bytes."""
    low_table, high_table = _build_advance_tables(doublings)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


@cache
def _build_advance_tables(doublings: int) -> np.ndarray:
    if doublings:
        return _advance_crc(_build_advance_tables(doublings - 1), doublings - 1)
    halfwords = np.arange(1 << 16, dtype=np.uint32)
    registers = np.stack([halfwords, halfwords << 16])
    for _ in range(32):
        registers = registers >> 1 ^ (registers & 1) * np.uint32(_POLYNOMIAL)
    return registers
