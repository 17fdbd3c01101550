"""Decoding of chunked and compressed HTTP payloads (RFC 9110, 9112)."""

import io
import re

import pyarrow as pa

# Maps HTTP content codings to Arrow codecs. Arrow's gzip reader also accepts the zlib format.
_CODECS = {
    "br": "brotli",
    "deflate": "gzip",
    "gzip": "gzip",
    "x-gzip": "gzip",
    "zstd": "zstd",
}
# Listed in the order in which a server applies them.
_ENCODING_HEADERS = ("content-encoding", "transfer-encoding")
_STALE_HEADER_PATTERN = re.compile(
    rf"(?im)^(?=(?:{'|'.join(_ENCODING_HEADERS)}|content-length):)"
)

_READ_CHUNK_BYTES = 1 << 18


def decode_message(headers: str, payload: bytes, max_bytes: int) -> tuple[str, bytes]:
    """Return the headers, with stale fields prefixed by ``X-Original-``, and the decoded payload.

    Both are returned unchanged if an encoding is unknown, the payload is malformed, or it
    decompresses to more than ``max_bytes``.
    """
    header_values = (
        re.findall(rf"(?im)^{field}:(.*)", headers) for field in _ENCODING_HEADERS
    )
    names = re.findall(
        r"[\w-]+",
        ",".join(value for values in header_values for value in values).lower(),
    )
    encodings = [name for name in reversed(names) if name != "identity"]
    body = payload
    try:
        for name in encodings:
            body = (
                _decode_chunked(body)
                if name == "chunked"
                else _decompress(body, _CODECS[name], max_bytes)
            )
    except (KeyError, OSError, ValueError):
        return headers, payload
    return (
        _STALE_HEADER_PATTERN.sub("X-Original-", headers) if encodings else headers
    ), body


def _decode_chunked(data: bytes) -> bytes:
    stream, body = io.BytesIO(data), bytearray()
    while chunk_size := int(stream.readline().partition(b";")[0], 16):
        if not 0 < chunk_size <= len(data) - stream.tell():
            raise ValueError("a chunk runs past the payload")
        body += stream.read(chunk_size)
        if stream.readline().strip():
            raise ValueError("a chunk is longer than announced")
    return bytes(body)


def _decompress(data: bytes, codec: str, max_bytes: int) -> bytes:
    body = bytearray()
    with pa.CompressedInputStream(pa.BufferReader(data), codec) as stream:
        while chunk := stream.read(_READ_CHUNK_BYTES):
            body += chunk
            if len(body) > max_bytes:
                raise ValueError("the payload expands too far")
    return bytes(body)
