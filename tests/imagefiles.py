"""Small image encoders for tests: images made up here, written as BMP and PNG bytes."""

import struct
import zlib

import numpy as np


def bmp_bytes(rgb: np.ndarray, top_down: bool = False) -> bytes:
    h, w, _ = rgb.shape
    stride = (w * 3 + 3) & ~3
    rows = rgb[:, :, ::-1] if top_down else rgb[::-1, :, ::-1]
    body = b"".join(r.tobytes() + b"\0" * (stride - w * 3) for r in rows)
    header = struct.pack("<2sIHHI", b"BM", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, -h if top_down else h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    return header + info + body


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _predicted(row_filter: int, left: int, up: int, corner: int) -> int:
    """What a PNG row filter (0 to 4) expects a byte to be."""
    if row_filter == 4:
        # the neighbour nearest to left + up - corner; the first of left, up and corner on ties
        return min((left, up, corner), key=lambda v: abs(left + up - corner - v))
    return (0, left, up, (left + up) // 2)[row_filter]


def png_bytes(pixels: np.ndarray, row_filter: int = 0) -> bytes:
    """8-bit PNG of grey (h, w, 1), RGB or RGBA pixels, with one filter on every row."""
    h, w, c = pixels.shape
    colour = {1: 0, 3: 2, 4: 6}[c]
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0))).reshape(h + 1, -1).tolist()
    raw = bytearray()
    for above, row in zip(padded, padded[1:]):
        raw.append(row_filter)
        raw += bytes((row[i] - _predicted(row_filter, row[i - c], above[i], above[i - c])) % 256 for i in range(c, len(row)))
    ihdr = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(bytes(raw)))
            + _chunk(b"IEND", b""))


def random_rgb(h: int, w: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 256, (h, w, 3), dtype=np.uint8)
