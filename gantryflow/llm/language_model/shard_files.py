"""Reads and writes model shards as Arrow files in a folder shared by all executors."""

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs


def write_shard(folder: str, shard: int, batch: pa.RecordBatch) -> None:
    """Write a shard file atomically. Task retries are idempotent: they overwrite it with identical content."""
    filesystem, path = _resolve_shard_path(folder, shard)
    filesystem.create_dir(posixpath.dirname(path))
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def load_shard(folder: str, shard: int) -> pa.RecordBatch:
    """Load a shard, memory-mapping it on a locally mounted filesystem and reading it in full from any other store."""
    filesystem, path = _resolve_shard_path(folder, shard)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        return pa.ipc.open_file(source).get_batch(0)


def _resolve_shard_path(folder: str, shard: int) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{folder.replace('s3a://', 's3://', 1)}/{shard:06}.arrow"
    )
