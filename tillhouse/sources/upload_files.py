"""Read and write individual uploads inside a task, for cases that Spark's readers and writers can't handle.

Spark's readers skip names starting with `_` or `.`, fail on colons, infer compression from the extension rather than
the content and can't report which file is corrupt. Its writers can't set the output file name.
"""

import codecs
import posixpath
import re
import urllib.parse
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain

from pyarrow.fs import FileInfo, FileSystem

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Magic bytes of each compression format.
_COMPRESSION_SIGNATURES = {
    b"\x1f\x8b": "gzip",
    b"BZh": "bz2",
    b"\x28\xb5\x2f\xfd": "zstd",
    b"\x04\x22\x4d\x18": "lz4",
}
_BLOCK_BYTES = 4 * 1024 * 1024
_JSON_STRING_PATTERN = re.compile(rb'"[^"\\]*(?:\\.[^"\\]*)*"?')


class CorruptUploadError(Exception):
    """Raised when a file is readable but can't be decompressed."""


def resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style folder URI to a PyArrow file system and path."""
    scheme, _, location = folder.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{urllib.parse.quote(location, safe='/:@')}"
    )


def get_size_and_mtime(info: FileInfo) -> tuple[int, int]:
    """Return a file's size in bytes and its mtime in microseconds, truncated to Spark's millisecond precision."""
    return info.size, info.mtime_ns // 1_000_000 * 1000


def write_upload(
    folder: str, name: str, content: Iterable[bytes], staging_folder: str
) -> None:
    """Write a file atomically, replacing any existing one. `staging_folder` must be on the same file system."""
    file_system, root = resolve_file_system(folder)
    # Use a unique staging path so that retried or speculative task attempts never write to the same file.
    target_path = f"{root}/{name}"
    staging_path = f"{resolve_file_system(staging_folder)[1]}/{uuid.uuid4().hex}"
    file_system.create_dir(posixpath.dirname(target_path))
    with file_system.open_output_stream(staging_path, compression=None) as file:
        file.writelines(content)
    file_system.move(staging_path, target_path)


def _read_blocks(
    file_system: FileSystem, path: str, compression: str | None
) -> Iterator[bytes]:
    with file_system.open_input_stream(path, compression) as stream:
        while block := stream.read(_BLOCK_BYTES):
            yield block


def _detect_and_validate_compression(file_system: FileSystem, path: str) -> str | None:
    """Detect a file's compression codec and verify that the whole file decompresses."""
    with file_system.open_input_stream(path, compression=None) as stream:
        header = stream.read(4)
    compression = next(
        (
            name
            for signature, name in _COMPRESSION_SIGNATURES.items()
            if header.startswith(signature)
        ),
        None,
    )
    if not compression and path.endswith(".gz"):
        raise CorruptUploadError(path)
    if compression:
        try:
            deque(_read_blocks(file_system, path, compression), maxlen=0)
        except OSError as error:
            # If the raw read also fails, this is a storage error. Let it propagate so that the task is retried.
            deque(_read_blocks(file_system, path, None), maxlen=0)
            raise CorruptUploadError(path) from error
    return compression


def _split_lines(blocks: Iterator[bytes]) -> Iterator[list[bytes]]:
    partial_line = []
    for block in chain([next(blocks, b"").removeprefix(codecs.BOM_UTF8)], blocks):
        end = max(block.rfind(b"\n"), block.rfind(b"\r")) + 1
        if end:
            yield b"".join([*partial_line, block[:end]]).splitlines()
            partial_line = []
        partial_line.append(block[end:])
    yield b"".join(partial_line).splitlines()


def _split_json_segments(lines: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
    """Group lines into candidate JSON values, yielding each segment with its net bracket depth.

    A segment ends when its brackets close, or when two values have no delimiter between them, as after truncation.
    """
    buffer, depth, is_continued = [], 0, False
    for line in lines:
        stripped = _JSON_STRING_PATTERN.sub(b'"', line).strip(b" \t")
        if not stripped:
            continue
        if buffer and (depth <= 0 or not (is_continued or stripped[0] in b"}],:")):
            yield b"\n".join(buffer), depth
            buffer, depth = [], 0
        buffer.append(line)
        depth += (
            stripped.count(b"{")
            + stripped.count(b"[")
            - stripped.count(b"}")
            - stripped.count(b"]")
        )
        is_continued = stripped[-1] in b"{[,:"
    if buffer:
        yield b"\n".join(buffer), depth


def _find_malformed_documents(segments: Iterable[tuple[bytes, int]]) -> dict[int, int]:
    """Map the first segment index to the last for each document split by a syntax error, such as a missing comma."""
    unclosed, end_by_start = [], {}
    for index, (_, depth) in enumerate(segments):
        unclosed += [index] * depth
        for _ in range(min(-depth, len(unclosed))):
            end_by_start[unclosed.pop()] = index
    return end_by_start


def read_upload(
    file_system: FileSystem, path: str, multiline: bool
) -> Iterator[list[bytes | None]]:
    """Yield a file's lines, or its top-level JSON values if `multiline` is set, in batches of a few megabytes.

    Fragments of a malformed document are replaced with None so they aren't mistaken for valid documents. Raises
    `CorruptUploadError` before yielding anything if the file can't be fully decompressed.
    """
    compression = _detect_and_validate_compression(file_system, path)
    if not multiline:
        yield from _split_lines(_read_blocks(file_system, path, compression))
        return

    def read_segments() -> Iterator[tuple[bytes, int]]:
        return _split_json_segments(
            chain.from_iterable(
                _split_lines(_read_blocks(file_system, path, compression))
            )
        )

    end_by_start = _find_malformed_documents(read_segments())
    malformed_end = -1
    batch, batch_bytes = [], 0
    for index, (text, _) in enumerate(read_segments()):
        malformed_end = max(malformed_end, end_by_start.get(index, -1))
        batch.append(text if index > malformed_end else None)
        batch_bytes += len(text)
        if batch_bytes >= _BLOCK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch
