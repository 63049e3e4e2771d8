"""Files that tasks write and read themselves, on any store that PyArrow can reach.

Tasks know nothing of Hadoop's default file system, so give them addresses from ``files.resolve``.
"""

import uuid
from collections.abc import Callable, Iterable
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    scheme, _, rest = address.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def open_file(address: str) -> pa.NativeFile:
    """Open a file for reads at any offset."""
    system, path = _resolve_filesystem(address)
    return system.open_input_file(path)


def write_atomically(
    folder: str, chunks: Iterable[bytes], name: Callable[[], str]
) -> int:
    """Write a file under a hidden name, then give it the one that ``name`` returns; give its size.

    So a lost task leaves no half-written file in sight. The name should identify the content: if
    an earlier attempt has taken it, that file stands and this one is discarded.
    """
    system, path = _resolve_filesystem(folder)
    attempt = f"{path}/_attempt-{uuid.uuid4().hex}"
    with system.open_output_stream(
        attempt, compression=None, buffer_size=2**20
    ) as stream:
        size = sum(map(stream.write, chunks))
    target = f"{path}/{name()}"
    if system.get_file_info(target).type == FileType.NotFound:
        system.move(attempt, target)
    else:
        system.delete_file(attempt)
    return size
