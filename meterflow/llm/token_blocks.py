"""Token file format: a shared frequency table followed by encoded blocks.

All numbers are little-endian. A file starts with ``MAGIC``, followed by frames that each contain a
length (u32), a CRC-32 (u32) and a payload. A block holds whole documents::

    header      id count, lane count, directory size, CRC-32 of ids  u32 each
    directory   doc ids, null flags, document lengths                i64 each, deflated
    checkpoint  rANS state of each lane                              u64 each
    words       encoded token ids                                    u32 each

Given the frequency table, each block can be decoded independently.
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from meterflow.llm.ragged import Ragged, lengths_to_offsets
from meterflow.llm.rans import CorruptDataError, FrequencyTable, decode, encode

MAGIC = b"TOKRANS1"

_FRAME, _HEADER = "<II", "<IIII"


def encode_frame(payload: bytes) -> bytes:
    return struct.pack(_FRAME, len(payload), zlib.crc32(payload)) + payload


def read_frame(file: pa.NativeFile, offset: int) -> bytes:
    """Return the payload of the frame at ``offset``, validating its length and checksum."""
    start = offset + struct.calcsize(_FRAME)
    if start <= file.size():
        length, checksum = struct.unpack(_FRAME, file.read_at(start - offset, offset))
        if 0 < length <= file.size() - start:
            payload = file.read_at(length, start)
            if zlib.crc32(payload) == checksum:
                return payload
    raise CorruptDataError(
        f"The part at byte {offset} is cut off or fails its checksum."
    )


def read_frequency_table(file: pa.NativeFile) -> FrequencyTable:
    if file.read_at(len(MAGIC), 0) != MAGIC:
        raise CorruptDataError("This is not a token file.")
    return FrequencyTable.from_bytes(read_frame(file, len(MAGIC)))


def pack_block(doc_ids: pa.Array, ids: Ragged, table: FrequencyTable) -> bytes:
    columns = [doc_ids.fill_null(0), doc_ids.is_null(), ids.lengths]
    directory = zlib.compress(
        np.stack([np.asarray(column, "<i8") for column in columns])
    )
    states, words = encode(ids.values, table)
    checksum = zlib.crc32(ids.values.astype("<u4"))
    header = struct.pack(
        _HEADER, len(ids.values), len(states), len(directory), checksum
    )
    return b"".join(
        [header, directory, states.astype("<u8").tobytes(), words.tobytes()]
    )


def unpack_block(block: bytes, table: FrequencyTable) -> tuple[pa.Array, Ragged]:
    n_ids, n_lanes, directory_size, checksum = struct.unpack_from(_HEADER, block)
    states_offset = struct.calcsize(_HEADER) + directory_size
    directory = zlib.decompress(block[struct.calcsize(_HEADER) : states_offset])
    doc_ids, is_null, lengths = np.frombuffer(directory, "<i8").reshape(3, -1)
    states = np.frombuffer(block, "<u8", n_lanes, states_offset)
    ids = decode(
        states,
        np.frombuffer(block[states_offset + states.nbytes :], "<u4"),
        n_ids,
        table,
    )
    if zlib.crc32(ids) != checksum:
        raise CorruptDataError("The decoded ids fail their checksum.")
    return pa.array(doc_ids, mask=is_null != 0), Ragged(
        ids, lengths_to_offsets(lengths)
    )
