"""Streaming record I/O for a single WARC 1.1 file (ISO 28500)."""

import gzip
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

from pyarrow.fs import FileSystem

_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_READ_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """A WARC record: raw `header` bytes, header `fields` keyed by lowercase name, and the content `block`."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    @classmethod
    def of(cls, fields: dict[str, str], block: bytes) -> "Record":
        fields = {**fields, "Content-Length": str(len(block))}
        lines = [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in fields.items()),
            "",
            "",
        ]
        return cls(
            "\r\n".join(lines).encode(),
            {name.lower(): value for name, value in fields.items()},
            block,
        )

    def to_bytes(self) -> bytes:
        return b"".join([self.header, self.block, _RECORD_END])

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP header stripped if it is an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(b"\r\n\r\n")[2] if is_http else self.block


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    fields, name = {}, ""
    for line in (line.decode(errors="replace") for line in lines):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt Content-Length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raises `ValueError` on the first malformed or truncated record."""
    while version := stream.readline(_MAX_HEADER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:20]!r}")
        lines = [version]
        remaining_bytes = _MAX_HEADER_BYTES
        while lines[-1].rstrip(b"\r\n"):
            lines.append(stream.readline(remaining_bytes))
            remaining_bytes -= len(lines[-1])
        fields = _parse_fields(lines[1:-1])
        if not lines[-1] or not fields.get("content-length", "").isdecimal():
            raise ValueError("a record's header is incomplete")
        block = _read_block(stream, int(fields["content-length"]))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError("a record does not end where its length says")
        yield Record(b"".join(lines), fields, block)


def create_file(uri: str) -> BinaryIO:
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> BinaryIO:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def write_stream(uri: str, records: Iterable[Record], level: int) -> int:
    """Write records as a single gzip stream and return the record count."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    count = 0
    with create_file(uri) as file:
        for count, record in enumerate(records, 1):
            file.write(compressor.compress(record.to_bytes()))
        file.write(compressor.flush())
    return count


def rewrite_as_members(
    source_uri: str, target_uri: str, index_uri: str, level: int
) -> tuple[int, str | None]:
    """Decompress the source once, write each record unchanged as its own gzip member, and add it to the index.

    Returns the record count and an error message, which is None if the source was read to the end.
    """
    offset, count = 0, 0
    with open_file(source_uri) as source, create_file(
        target_uri
    ) as target, create_file(index_uri) as index_file:
        try:
            for count, record in enumerate(
                parse_records(gzip.GzipFile(fileobj=source, mode="rb")), 1
            ):
                member = zlib.compress(record.to_bytes(), level, _GZIP_WBITS)
                entry = {
                    "offset": offset,
                    "length": len(member),
                    "record_id": record.fields.get("warc-record-id"),
                    "record_type": record.fields.get("warc-type"),
                    "url": record.fields.get("warc-target-uri"),
                }
                target.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                offset += len(member)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            return count, str(error)
    return count, None


def read_member(file: BinaryIO, offset: int, length: int) -> Record:
    file.seek(offset)
    return next(
        parse_records(io.BytesIO(zlib.decompress(file.read(length), _GZIP_WBITS)))
    )
