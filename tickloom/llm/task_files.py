"""Direct file I/O from Spark tasks on any shared file system supported by Arrow."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tickloom.sources.files import resolve_file_system
from tickloom.sources.folder import Folder, TemporaryFolder


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[Folder]:
    """Yield a staging folder that is published to ``path`` only if the block succeeds."""
    target = Folder(spark, path)
    if target.exists():
        raise FileExistsError(path)
    with TemporaryFolder(target.parent(), "_writing") as staging_folder:
        yield staging_folder
        staging_folder.publish(target)


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed to ``name`` on success.

    This prevents different task attempts from interleaving their output.
    """
    filesystem, folder = resolve_file_system(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        filesystem.move(temp_path, f"{folder}/{name}")
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads, memory-mapping it if it is locally mounted."""
    filesystem, path = resolve_file_system(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)
