"""Reading stored image bytes: integrity, header shape and resizing.

Image bytes are parsed where they are scanned, in Arrow UDFs, so
the shuffles downstream carry only the small metadata and never the bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_START = b"\xff\xd8"
JPEG_END = b"\xff\xd9"
# JPEG start-of-frame markers that carry a frame header: SOF0-SOF3, SOF5-SOF7,
# SOF9-SOF11 and SOF13-SOF15 (0xC4, 0xC8 and 0xCC are other segments).
JPEG_FRAME_MARKERS = frozenset(
    [0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF]
)
# JPEG markers that stand alone, without a length field: TEM and RST0-RST7.
JPEG_BARE_MARKERS = frozenset([0x01, 0xD0, 0xD1, 0xD2, 0xD3, 0xD4, 0xD5, 0xD6, 0xD7])
# Samples per pixel of each PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}

INSPECTION = T.StructType(
    [
        T.StructField("format", T.StringType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
    ]
)


def _inspect_png(data: bytes):
    """Walk the PNG chunks; return (reason, height, width, channels)."""
    size = len(data)
    pos = 8
    bad_crc = False
    first = True
    header = None
    ended = False
    broken = False
    while True:
        if pos + 8 > size:
            broken = True
            break
        length, kind = struct.unpack(">I4s", data[pos : pos + 8])
        if length > 0x7FFFFFFF or pos + 12 + length > size:
            broken = True
            break
        body = data[pos + 8 : pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length : pos + 12 + length])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            bad_crc = True
        if first:
            if kind != b"IHDR" or length != 13:
                broken = True
            else:
                header = struct.unpack(">IIBBBBB", body)
            first = False
        pos += 12 + length
        if kind == b"IEND":
            ended = True
            break
    if bad_crc:
        return "bad_checksum", None, None, None
    if broken or not ended or header is None:
        return "truncated", None, None, None
    width, height, _depth, colour = header[0], header[1], header[2], header[3]
    return None, height, width, PNG_CHANNELS.get(colour)


def _inspect_jpeg(data: bytes):
    """Walk the JPEG markers up to the first scan; return (reason, height, width, channels)."""
    size = len(data)
    pos = 2
    frame = None
    while True:
        if pos + 2 > size or data[pos] != 0xFF:
            return "truncated", None, None, None
        while pos + 1 < size and data[pos + 1] == 0xFF:
            pos += 1
        if pos + 2 > size:
            return "truncated", None, None, None
        marker = data[pos + 1]
        if marker in JPEG_BARE_MARKERS:
            pos += 2
            continue
        if marker == 0xD9:
            break
        if pos + 4 > size:
            return "truncated", None, None, None
        (length,) = struct.unpack(">H", data[pos + 2 : pos + 4])
        if length < 2 or pos + 2 + length > size:
            return "truncated", None, None, None
        if marker in JPEG_FRAME_MARKERS and frame is None:
            if length < 8:
                return "truncated", None, None, None
            _precision, height, width, components = struct.unpack(">BHHB", data[pos + 4 : pos + 10])
            frame = (height, width, components)
        if marker == 0xDA:
            break
        pos += 2 + length
    if frame is None or not data.endswith(JPEG_END):
        return "truncated", None, None, None
    return None, frame[0], frame[1], frame[2]


def inspect_bytes(data: bytes | None):
    """Classify one stored file: (format, valid, reason, height, width, channels).

    Reasons, first match wins: ``missing`` (no content), ``empty`` (zero bytes),
    ``not_image`` (neither the PNG signature nor FFD8), ``bad_checksum`` (a PNG
    chunk CRC is wrong) and ``truncated`` (any other structural failure).
    Only the headers are read; pixel data is not decoded.
    """
    if data is None:
        return None, False, "missing", None, None, None
    if len(data) == 0:
        return None, False, "empty", None, None, None
    if data[:8] == PNG_SIGNATURE:
        fmt, (reason, h, w, c) = "png", _inspect_png(data)
    elif data[:2] == JPEG_START:
        fmt, (reason, h, w, c) = "jpeg", _inspect_jpeg(data)
    else:
        return None, False, "not_image", None, None, None
    if reason is not None:
        return fmt, False, reason, None, None, None
    return fmt, True, None, h, w, c


@arrow_udf(INSPECTION)
def inspect_image(content: pa.Array) -> pa.Array:
    """:func:`inspect_bytes` over a binary column; one file at a time is held as a Python object."""
    pa.default_memory_pool().release_unused()  # of the batch before
    found = [dict(zip(INSPECTION.names, inspect_bytes(file.as_py()))) for file in content]
    return pa.array(found, to_arrow_type(INSPECTION))


# --- resizing -----------------------------------------------------------------


def _cubic(x: np.ndarray, a: float = -0.5) -> np.ndarray:
    x = np.abs(x)
    return np.where(
        x < 1,
        ((a + 2) * x - (a + 3)) * x * x + 1,
        np.where(x < 2, ((a * x - 5 * a) * x + 8 * a) * x - 4 * a, 0.0),
    )


def _resize_weights(src: int, dst: int) -> np.ndarray:
    """(dst, src) bicubic resampling matrix, widened when shrinking (anti-aliased)."""
    scale = src / dst
    support = 2.0 * max(scale, 1.0)
    centers = (np.arange(dst) + 0.5) * scale
    taps = np.arange(src) + 0.5
    w = _cubic((taps[None, :] - centers[:, None]) / max(scale, 1.0))
    w[np.abs(taps[None, :] - centers[:, None]) > support] = 0.0
    total = w.sum(axis=1, keepdims=True)
    total[total == 0] = 1.0
    return w / total


def resize_bicubic(rgb: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bicubic resize of an (h, w, 3) array to (height, width, 3), ignoring aspect ratio.

    The resampling is separable: one matrix product over the rows (BLAS), then
    a small contraction over the columns.
    """
    wy = _resize_weights(rgb.shape[0], height)
    wx = _resize_weights(rgb.shape[1], width)
    h, w, c = rgb.shape
    rows = (wy @ rgb.reshape(h, w * c).astype(np.float64)).reshape(height, w, c)
    out = np.einsum("xw,ywc->yxc", wx, rows, optimize=True)
    return np.clip(np.rint(out), 0, 255)
