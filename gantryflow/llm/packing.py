"""Compact serialization for arrays exchanged between tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

from gantryflow.llm.arrays import binary_array, get_binary_buffers, lengths_to_offsets

# Each column holds either non-negative integers or byte strings.
Columns = Sequence[np.ndarray | pa.Array]

_VALUES, _GAPS, _STRING_BYTES = range(3)


def pack(*columns: np.ndarray | pa.Array) -> bytes:
    """Serialize columns to compressed bytes.

    Sorted columns are delta-encoded. Each column is split into byte planes, least significant first, which
    compresses far better.
    """
    arrays = []
    for column in columns:
        if isinstance(column, pa.Array):
            data, offsets = get_binary_buffers(column)
            arrays += [(_VALUES, np.diff(offsets)), (_STRING_BYTES, data)]
        elif (column[1:] >= column[:-1]).all():
            arrays.append((_GAPS, np.diff(column, prepend=0)))
        else:
            arrays.append((_VALUES, column))

    header, planes = [len(arrays)], []
    for encoding, array in arrays:
        byte_width = (int(array.max(initial=0)).bit_length() + 7) // 8
        raw_bytes = np.ascontiguousarray(array, array.dtype.newbyteorder("<")).view(
            np.uint8
        )
        header += [encoding, len(array), byte_width]
        planes += [
            raw_bytes[byte_idx :: array.itemsize].tobytes()
            for byte_idx in range(byte_width)
        ]
    return zstandard.compress(b"".join([np.array(header, "<u4").tobytes(), *planes]), 1)


def unpack(packed: bytes) -> Columns:
    """Deserialize columns written by :func:`pack`. Integers are returned as int64."""
    payload = zstandard.decompress(packed)
    num_arrays = int.from_bytes(payload[:4], "little")
    columns, offset = [], 4 + 12 * num_arrays
    for encoding, length, byte_width in (
        np.frombuffer(payload, "<u4", 3 * num_arrays, 4).reshape(-1, 3).tolist()
    ):
        array = np.zeros(length, np.uint8 if encoding == _STRING_BYTES else "<i8")
        for byte_idx in range(byte_width):
            array.view(np.uint8)[byte_idx :: array.itemsize] = np.frombuffer(
                payload, np.uint8, length, offset
            )
            offset += length
        if encoding == _STRING_BYTES:
            columns.append(binary_array(array, lengths_to_offsets(columns.pop())))
        else:
            columns.append(np.cumsum(array, out=array) if encoding == _GAPS else array)
    return columns


def unpack_all(payloads: Sequence[bytes]) -> Columns:
    """Unpack multiple payloads and concatenate their corresponding columns in order."""
    columns = zip(*map(unpack, payloads))
    return [
        (
            pa.concat_arrays(parts)
            if isinstance(parts[0], pa.Array)
            else np.concatenate(parts)
        )
        for parts in columns
    ]


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch to a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(payload: bytes) -> pa.RecordBatch:
    """Deserialize a record batch written by :func:`serialize_batch`."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
