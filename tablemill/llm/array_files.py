"""Store NumPy arrays as Arrow IPC files in a directory shared by all workers."""

import uuid
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tablemill.sources.filesystem import Folder, resolve_task_file_system


class ArrayFolder(NamedTuple):
    """Task-side handle to a directory on a mounted file system, HDFS or an object store."""

    uri: str

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "ArrayFolder":
        """Create the directory if it does not exist."""
        folder = Folder(spark, path)
        folder.create()
        return cls(folder.uri())

    def save(
        self,
        name: str,
        arrays: Mapping[str, np.ndarray],
        compression: str | None = None,
    ) -> None:
        """Write the arrays to a file atomically. Repeated task attempts must write the same content to the same name."""
        batch = pa.record_batch(
            {
                key: pa.LargeListArray.from_arrays([0, len(v)], v)
                for key, v in arrays.items()
            }
        )
        options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
        filesystem, path = resolve_task_file_system(f"{self.uri}/{name}.arrow")
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema, options=options
        ) as writer:
            writer.write(batch)
        filesystem.move(temp_path, path)

    def load(self, name: str) -> dict[str, np.ndarray]:
        """Load a file's arrays as read-only. Files on a mounted file system are memory-mapped; others are downloaded."""
        filesystem, path = resolve_task_file_system(f"{self.uri}/{name}.arrow")
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(
                source, options=pa.ipc.IpcReadOptions(use_threads=False)
            ).get_batch(0)
        return {
            key: batch[key].values.to_numpy(zero_copy_only=False)
            for key in batch.schema.names
        }
