"""Per-image helpers used inside Arrow-batched UDFs: decoding, RGB conversion, resizing.

These are small NumPy routines for one image at a time; Spark partitions and batches
the images. Decoding reads the format from the content, never from the file name:

* BMP: uncompressed 24-bit, bottom-up or top-down rows padded to 4 bytes.
* PNG: 8-bit grey, RGB or RGBA, not interlaced, all five row filters.

A file is decodable only when it is complete: every pixel byte is present and, for PNG,
the image data inflates to exactly the expected size and the end chunk is there.
Pixels come out as an (height, width, channels) uint8 array, channels in R, G, B(, A).
"""

from __future__ import annotations

import struct
import zlib
from functools import lru_cache

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# PNG colour types accepted, with their channel counts: grey, RGB, RGBA.
PNG_CHANNELS = {0: 1, 2: 3, 6: 4}


def _decode_bmp(buf: bytes) -> np.ndarray | None:
    if len(buf) < 54:
        return None
    offset, header_size, width, height, planes, bpp, compression = struct.unpack_from("<IIiiHHI", buf, 10)
    if header_size < 40 or planes != 1 or bpp != 24 or compression != 0 or width <= 0 or height == 0:
        return None
    rows = abs(height)
    stride = (width * 3 + 3) & ~3
    if offset < 14 + header_size or offset + stride * rows > len(buf):
        return None
    raw = np.frombuffer(buf, dtype=np.uint8, count=stride * rows, offset=offset).reshape(rows, stride)
    bgr = raw[:, : width * 3].reshape(rows, width, 3)
    if height > 0:
        bgr = bgr[::-1]
    return np.ascontiguousarray(bgr[:, :, ::-1])


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(data: bytes, height: int, row_bytes: int, bpp: int) -> np.ndarray | None:
    if len(data) != height * (row_bytes + 1):
        return None
    rows = np.frombuffer(data, dtype=np.uint8).reshape(height, row_bytes + 1)
    out = np.zeros((height, row_bytes), dtype=np.uint8)
    prior = np.zeros(row_bytes, dtype=np.int64)
    for y in range(height):
        kind = int(rows[y, 0])
        line = rows[y, 1:].astype(np.int64)
        if kind == 0:
            cur = line
        elif kind == 1:
            cur = np.cumsum(line.reshape(-1, bpp), axis=0).ravel() & 0xFF
        elif kind == 2:
            cur = (line + prior) & 0xFF
        elif kind in (3, 4):
            # plain lists, padded by a pixel on the left, are much faster here than array elements
            done, above = [0] * bpp + line.tolist(), [0] * bpp + prior.tolist()
            for i in range(bpp, len(done)):
                left, up = done[i - bpp], above[i]
                pred = (left + up) >> 1 if kind == 3 else _paeth(left, up, above[i - bpp])
                done[i] = (done[i] + pred) & 0xFF
            cur = np.array(done[bpp:], dtype=np.int64)
        else:
            return None
        out[y] = cur
        prior = cur
    return out


def _decode_png(buf: bytes) -> np.ndarray | None:
    if not buf.startswith(PNG_SIGNATURE):
        return None
    pos, header, idat, ended = 8, None, [], False
    while pos + 12 <= len(buf):
        (length,) = struct.unpack_from(">I", buf, pos)
        kind = buf[pos + 4: pos + 8]
        body = buf[pos + 8: pos + 8 + length]
        if len(body) != length or pos + 12 + length > len(buf):
            return None
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body) if length == 13 else None
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos += 12 + length
    if header is None or not ended or not idat:
        return None
    width, height, depth, colour, method, filt, interlace = header
    if depth != 8 or colour not in PNG_CHANNELS or method or filt or interlace or width == 0 or height == 0:
        return None
    channels = PNG_CHANNELS[colour]
    try:  # a byte beyond the expected size is enough to tell that there are too many
        raw = zlib.decompressobj().decompress(b"".join(idat), height * (width * channels + 1) + 1)
    except zlib.error:
        return None
    pixels = _unfilter(raw, height, width * channels, channels)
    if pixels is None:
        return None
    return pixels.reshape(height, width, channels)


def decode(buf: bytes | None) -> np.ndarray | None:
    """Pixels of a complete BMP or PNG as (h, w, c) uint8 in R, G, B(, A) order, else None."""
    if not buf:
        return None
    buf = bytes(buf)
    if buf[:2] == b"BM":
        return _decode_bmp(buf)
    if buf[:8] == PNG_SIGNATURE:
        return _decode_png(buf)
    return None


def _complete_jpeg(buf: bytes) -> bool:
    """Whether the end marker follows the image data; those inside embedded previews don't count."""
    at = 2
    while at + 4 <= len(buf) and buf[at] == 0xFF:
        kind, length = buf[at + 1], int.from_bytes(buf[at + 2 : at + 4])
        if kind == 0xFF:  # a fill byte
            at += 1
            continue
        at += 2 + length
        while kind == 0xDA:  # image data: up to a marker that isn't a restart or an escaped 0xFF
            at = buf.find(b"\xff", at)
            if at < 0 or at + 1 >= len(buf):
                return False
            if buf[at + 1] == 0xD9:
                return True
            if buf[at + 1] and not 0xD0 <= buf[at + 1] <= 0xD7:
                break
            at += 2
    return False


def complete(buf: bytes | None) -> bool:
    """Whether ``buf`` is a JPEG, PNG or BMP file that wasn't cut off, going by its content."""
    buf = bytes(buf or b"")
    if buf.startswith(b"\xff\xd8"):
        return _complete_jpeg(buf)
    if buf.startswith(PNG_SIGNATURE):
        return b"IEND\xaeB`\x82" in buf[-64:]
    return buf.startswith(b"BM") and 54 < int.from_bytes(buf[2:6], "little") <= len(buf)


def to_rgb(pixels: np.ndarray) -> np.ndarray:
    """Three channels: grey is copied to R, G and B; alpha is dropped without blending."""
    channels = pixels.shape[2]
    if channels == 3:
        return pixels
    if channels == 1:
        return np.repeat(pixels, 3, axis=2)
    return np.ascontiguousarray(pixels[:, :, :3])


def cubic(t: np.ndarray, a: float = -0.5) -> np.ndarray:
    """Keys' cubic convolution kernel, zero for |t| >= 2."""
    t = np.abs(t)
    near = ((a + 2) * t - (a + 3)) * t * t + 1
    far = ((a * t - 5 * a) * t + 8 * a) * t - 4 * a
    return np.where(t < 1, near, np.where(t < 2, far, 0.0))


@lru_cache(maxsize=64)
def resize_weights(size_in: int, size_out: int) -> np.ndarray:
    """(size_out, size_in) weights of one resize pass.

    Output u is centred at (u + 0.5) * f, f = size_in / size_out; input k weighs
    cubic((k + 0.5 - centre) / max(f, 1)); each row's in-image weights sum to 1.
    """
    f = size_in / size_out
    scale = max(f, 1.0)
    centres = (np.arange(size_out) + 0.5) * f
    taps = np.arange(size_in) + 0.5
    w = cubic((taps[None, :] - centres[:, None]) / scale)
    total = w.sum(axis=1, keepdims=True)
    return w / np.where(total == 0, 1.0, total)


@lru_cache(maxsize=64)
def _resize_taps(size_in: int, size_out: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """``resize_weights`` without its zeros: (input index, weight) of every output's first tap, second tap and so on."""
    weights = resize_weights(size_in, size_out)
    used = weights != 0
    first, end = used.argmax(axis=1), size_in - used[:, ::-1].argmax(axis=1)
    taps = []
    for tap in range(int((end - first).max())):
        at = np.minimum(first + tap, size_in - 1)
        taps.append((at, np.where(first + tap < size_in, weights[np.arange(size_out), at], 0.0)))
    return taps


def _round_clip(x: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(x + 0.5), 0, 255)


def resize(rgb: np.ndarray, height: int, width: int) -> np.ndarray:
    """Stretch to (height, width): horizontal pass, then vertical, each rounded to 8 bits."""
    h, w, _ = rgb.shape
    if (h, w) == (height, width):
        return rgb
    img = rgb.astype(np.float64)
    if w != width:
        img = _round_clip(sum(weight[:, None] * img[:, at] for at, weight in _resize_taps(w, width)))
    if h != height:
        img = _round_clip(sum(weight[:, None, None] * img[at] for at, weight in _resize_taps(h, height)))
    return img.astype(np.uint8)
