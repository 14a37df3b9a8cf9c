"""Multi-member gzip files that tasks append to and read by byte range.

Each file is valid gzip as a whole, and each member can also be decompressed independently. Works on
any storage that ``pyarrow.fs`` supports: HDFS, object stores, or a directory mounted on every node.
"""

import uuid
import zlib
from contextlib import AbstractContextManager
from urllib.parse import quote

from pyarrow import fs

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4


class MemberWriter(AbstractContextManager):
    """Appends gzip members to a new file in ``folder``, created lazily on the first write.

    The file name is random, so a failed, retried or speculative task never touches another
    attempt's file. Only files reported by a completed task are ever read.
    """

    def __init__(self, folder: str, suffix: str):
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._folder, self._stream = folder, None

    def append(self, content: bytes) -> tuple[int, int]:
        """Write one gzip member and return its offset and compressed length."""
        if self._stream is None:
            filesystem, path = _resolve_filesystem(self._folder)
            filesystem.create_dir(path)
            self._stream = filesystem.open_output_stream(
                f"{path}/{self.name}", compression=None
            )
        offset = self.size
        self.size += self._stream.write(
            zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        )
        return offset, self.size - offset

    def __exit__(self, *_) -> None:
        if self._stream is not None:
            self._stream.close()


class MemberReader(AbstractContextManager):
    """Reads gzip members from files in ``folder``, keeping the most recently used file open."""

    def __init__(self, folder: str):
        self._system, self._path = _resolve_filesystem(folder)
        self._name, self._file = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Read and decompress one member. Raises ``zlib.error`` if it is corrupt."""
        if name != self._name:
            self.__exit__()
            self._name, self._file = name, self._system.open_input_file(
                f"{self._path}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)

    def __exit__(self, *_) -> None:
        if self._file is not None:
            self._file.close()


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and a path within it."""
    scheme, _, location = folder.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )
