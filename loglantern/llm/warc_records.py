"""Low-level WARC (ISO 28500) I/O: write records as gzip members, and read headers without loading content blocks."""

import gzip
import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

LINE_END = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"

# Gzip header prefix with a single extra field, "sl" (the skip length written by crawlers). It is followed by
# the member's compressed and uncompressed sizes, so a reader can skip a record without decompressing it.
SKIPPABLE_HEADER = GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0sl\x08\0"
MEMBER_SIZES_STRUCT = struct.Struct("<II")

READ_BYTES = 2**14
HEADER_BYTES = 2**10


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP start line and headers, escaping line breaks and omitting ``None`` values."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    ).encode()


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and compress one record as a standalone gzip member."""
    record = (
        serialize_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + 2 * LINE_END
    )
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    size = len(SKIPPABLE_HEADER) + len(compressed) + 2 * MEMBER_SIZES_STRUCT.size
    return (
        SKIPPABLE_HEADER
        + MEMBER_SIZES_STRUCT.pack(size, len(record))
        + compressed
        + MEMBER_SIZES_STRUCT.pack(zlib.crc32(record), len(record))
    )


class WarcRecord:
    """A record with parsed headers and a lazily read block, available only until the reader advances."""

    def __init__(self, stream: BinaryIO, offset: int):
        self.offset = offset
        self.headers = _read_headers(stream)
        if not self.headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError(f"the record at byte {offset} has no length")
        self._stream, self._unread = stream, int(self.headers["content-length"])

    def block(self) -> bytes:
        """Read and return the record's content block."""
        content = self._stream.read(self._unread)
        if len(content) < self._unread:
            raise CorruptArchiveError(f"the record at byte {self.offset} is cut off")
        self._unread = 0
        return content

    def skip_block(self) -> None:
        """Advance past the content block without loading all of it into memory."""
        if self._stream.seekable() and self._unread:
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._unread = 1
        while self._unread > READ_BYTES and (skipped := self._stream.read(READ_BYTES)):
            self._unread -= len(skipped)
        self.block()

    @property
    def is_read(self) -> bool:
        """Whether the content block has been fully consumed."""
        return not self._unread


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed or gzipped archive. A gzip member may contain any number of records."""
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    while (offset := file.tell()) < file_size:
        header = file.read(len(SKIPPABLE_HEADER) + MEMBER_SIZES_STRUCT.size)
        file.seek(offset)
        is_gzipped = header.startswith(GZIP_MAGIC)
        stream = (
            io.BufferedReader(_GzipMemberReader(file), HEADER_BYTES)
            if is_gzipped
            else file
        )
        member_end = offset + _parse_skip_length(header)
        while line := stream.readline(HEADER_BYTES):
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise CorruptArchiveError(f"there is no record near byte {file.tell()}")
            record = WarcRecord(
                stream, offset if is_gzipped else file.tell() - len(line)
            )
            yield record
            if not record.is_read and offset < member_end <= file_size:
                file.seek(member_end)
                break
            record.skip_block()


def parse_http_message(block: bytes) -> tuple[int | None, bytes]:
    """Return an HTTP message's status code (``None`` for requests) and body, decoding chunked and gzip encodings.

    Crawlers often store a decoded body but keep the encoding header, so a body that fails to decode is left as is.
    """
    message = io.BytesIO(block)
    start_line = message.readline().split()
    headers = _read_headers(message)
    body = message.read()
    decoders = ("transfer-encoding", "chunked", _decode_chunked_body), (
        "content-encoding",
        "gzip",
        gzip.decompress,
    )
    for header, encoding, decode in decoders:
        if encoding in headers.get(header, "").lower():
            with suppress(ValueError, OSError, EOFError, zlib.error):
                body = decode(body)
    has_status = (
        len(start_line) > 1 and len(start_line[1]) == 3 and start_line[1].isdigit()
    )
    return int(start_line[1]) if has_status else None, body


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().split(b";")[0], 16):
        chunks.append(stream.read(min(size, len(body))))
        stream.readline()
    return b"".join(chunks)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the blank line. Lowercase names, unfold continuation lines and comma-join duplicates."""
    headers, name = {}, None
    while line := stream.readline().rstrip(LINE_END).decode(errors="replace"):
        if line[0] in " \t" and name is not None:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = (
                f"{headers[name]}, {value.strip()}"
                if name in headers
                else value.strip()
            )
    return headers


def _parse_skip_length(header: bytes) -> int:
    """Return the compressed member size from the gzip header's skip-length field, or 0 if absent."""
    is_complete = len(header) == len(SKIPPABLE_HEADER) + MEMBER_SIZES_STRUCT.size
    has_skip_length = (
        is_complete
        and header[:4] == SKIPPABLE_HEADER[:4]
        and header[10:16] == SKIPPABLE_HEADER[10:]
    )
    return (
        MEMBER_SIZES_STRUCT.unpack_from(header, len(SKIPPABLE_HEADER))[0]
        if has_skip_length
        else 0
    )


class _GzipMemberReader(io.RawIOBase):
    """Decompresses one gzip member on demand. Once exhausted, it leaves the file positioned at the next member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(READ_BYTES)
            try:
                decompressed = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"a gzip member before byte {self._file.tell()} is corrupt"
                ) from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise CorruptArchiveError("the last gzip member is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
