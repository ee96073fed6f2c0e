"""Small image files built in the tests: PNGs of every colour type and minimal JPEG headers.

The pixels and headers are made up for the tests; they are valid or broken on
purpose, as each test needs.
"""

from __future__ import annotations

import struct
import zlib

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def chunk(kind: bytes, body: bytes, crc: int | None = None) -> bytes:
    value = zlib.crc32(kind + body) & 0xFFFFFFFF if crc is None else crc
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", value)


def png(width: int, height: int, colour: int, pixels: bytes | None = None, palette: bytes | None = None) -> bytes:
    """A PNG of 8-bit samples; ``pixels`` are the rows without filter bytes."""
    samples = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour]
    if pixels is None:
        pixels = bytes((x * 7 + y * 13) % 256 for y in range(height) for x in range(width * samples))
    stride = width * samples
    raw = b"".join(b"\x00" + pixels[y * stride : (y + 1) * stride] for y in range(height))
    parts = [PNG_SIGNATURE, chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0))]
    if colour == 3:
        parts.append(chunk(b"PLTE", palette or bytes(range(256)) * 3))
    parts += [chunk(b"IDAT", zlib.compress(raw)), chunk(b"IEND", b"")]
    return b"".join(parts)


def jpeg_header(height: int, width: int, components: int = 3, frame_marker: int = 0xC0, end: bool = True) -> bytes:
    """A JPEG skeleton: SOI, APP0, a frame header, a scan header and EOI (no real scan data)."""
    app0 = b"\xff\xe0" + struct.pack(">H", 16) + b"JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00"
    comps = b"".join(bytes([i + 1, 0x11, 0]) for i in range(components))
    sof = b"\xff" + bytes([frame_marker]) + struct.pack(">HBHHB", 8 + 3 * components, 8, height, width, components) + comps
    sos = b"\xff\xda" + struct.pack(">HB", 6 + 2 * components, components) + b"".join(
        bytes([i + 1, 0]) for i in range(components)
    ) + b"\x00\x3f\x00"
    return b"\xff\xd8" + app0 + sof + sos + b"\x12\x34\x56" + (b"\xff\xd9" if end else b"")
