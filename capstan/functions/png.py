"""A small PNG reader and writer for per-row use inside Arrow-batched UDFs.

Covers what the training pipeline needs without an imaging library: a strict
validity check (signature, chunk checksums, header, data and end chunks, data that
inflates to exactly the declared size), decoding to a uint8 array, colour conversion, bicubic resizing and a minimal encoder.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Bits per sample that each colour type allows.
DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# First column, first row, column step and row step of each pass of an interlaced image.
INTERLACED = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4),
              (1, 0, 2, 2), (0, 1, 1, 2))


class PngError(ValueError):
    """The bytes are not a complete, decodable PNG image."""


def _chunks(data: bytes):
    if data is None or len(data) < 8 or data[:8] != SIGNATURE:
        raise PngError("missing PNG signature")
    pos = 8
    while True:
        if pos + 8 > len(data):
            raise PngError("truncated before the end chunk")
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        end = pos + 8 + length
        if end + 4 > len(data):
            raise PngError(f"truncated {kind!r} chunk")
        body = data[pos + 8:end]
        (crc,) = struct.unpack(">I", data[end:end + 4])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise PngError(f"bad checksum in {kind!r} chunk")
        yield kind, body
        if kind == b"IEND":
            return
        pos = end + 4


def _passes(width: int, height: int, bits: int, interlaced: bool) -> list[tuple]:
    """(left, top, column step, row step, columns, rows, bytes a row) of each stored pass."""
    found = []
    for left, top, dx, dy in INTERLACED if interlaced else ((0, 0, 1, 1),):
        columns, rows = -(-(width - left) // dx), -(-(height - top) // dy)
        if columns > 0 and rows > 0:
            found.append((left, top, dx, dy, columns, rows, (columns * bits + 7) // 8))
    return found


def parse(data: bytes):
    """Validate and return (width, height, bit_depth, colour_type, raw, palette, passes)."""
    header = None
    idat = []
    palette = None
    for kind, body in _chunks(data):
        if header is None:
            if kind != b"IHDR" or len(body) != 13:
                raise PngError("first chunk is not a header")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"PLTE":
            if not body or len(body) % 3:
                raise PngError("palette length is not a multiple of 3")
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
    if header is None:
        raise PngError("no header chunk")
    width, height, depth, colour, _, _, interlace = header
    if width == 0 or height == 0 or depth not in DEPTHS.get(colour, ()):
        raise PngError("invalid header")
    if interlace > 1:
        raise PngError("unknown interlace method")
    if not idat:
        raise PngError("no image data")
    passes = _passes(width, height, CHANNELS[colour] * depth, interlace == 1)
    expected = sum(rows * (row_bytes + 1) for *_, rows, row_bytes in passes)
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat), expected + 1)
    except zlib.error as exc:
        raise PngError(f"image data does not inflate: {exc}") from None
    if not inflater.eof and len(raw) <= expected:
        raise PngError("image data stream is incomplete")
    if len(raw) != expected:
        raise PngError(f"image data inflates to {len(raw)} bytes, expected {expected}")
    start = 0
    for *_, rows, row_bytes in passes:
        end = start + rows * (row_bytes + 1)
        if max(raw[start:end:row_bytes + 1]) > 4:
            raise PngError("unknown row filter")
        start = end
    if colour == 3 and palette is None:
        raise PngError("palette image without a palette")
    return width, height, depth, colour, raw, palette, passes


def info(data: bytes):
    """(width, height, channels) of a valid PNG; raises ``PngError`` otherwise."""
    width, height, _, colour, *_ = parse(data)
    return width, height, (3 if colour == 3 else CHANNELS[colour])


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: bytes, height: int, row_bytes: int, bpp: int) -> np.ndarray:
    out = np.zeros((height, row_bytes), dtype=np.uint8)
    prior = np.zeros(row_bytes, dtype=np.int32)
    stride = row_bytes + 1
    for y in range(height):
        kind = raw[y * stride]
        line = np.frombuffer(raw, dtype=np.uint8, count=row_bytes,
                             offset=y * stride + 1).astype(np.int32)
        if kind == 0:
            cur = line
        elif kind == 2:
            cur = (line + prior) & 0xFF
        elif kind == 1:
            padded = np.zeros(((row_bytes + bpp - 1) // bpp) * bpp, dtype=np.int64)
            padded[:row_bytes] = line
            cur = (np.cumsum(padded.reshape(-1, bpp), axis=0).reshape(-1)[:row_bytes]
                   & 0xFF).astype(np.int32)
        elif kind in (3, 4):
            vals = line.tolist()
            up = prior.tolist()
            for x in range(row_bytes):
                left = vals[x - bpp] if x >= bpp else 0
                if kind == 3:
                    vals[x] = (vals[x] + ((left + up[x]) >> 1)) & 0xFF
                else:
                    upleft = up[x - bpp] if x >= bpp else 0
                    vals[x] = (vals[x] + _paeth(left, up[x], upleft)) & 0xFF
            cur = np.asarray(vals, dtype=np.int32)
        else:
            raise PngError(f"unknown row filter {kind}")
        out[y] = cur
        prior = cur
    return out


def _samples(rows: np.ndarray, depth: int, columns: int, colour: int) -> np.ndarray:
    """8-bit samples of unfiltered rows: palette indexes as they are, others scaled."""
    if depth == 16:
        return rows[:, ::2]
    if depth == 8:
        return rows
    bits = np.unpackbits(rows, axis=1).reshape(len(rows), -1, depth)
    values = (bits @ (1 << np.arange(depth)[::-1]))[:, :columns].astype(np.uint8)
    return values * np.uint8(255 // (2 ** depth - 1)) if colour == 0 else values


def decode_rgb(data: bytes) -> np.ndarray:
    """Decode to an (height, width, 3) uint8 array.

    Grey is copied to three channels and an alpha channel is dropped, not blended.
    16-bit samples keep their high byte; samples under 8 bits are scaled to 0-255. A pixel
    beyond the palette gets its last colour.
    """
    width, height, depth, colour, raw, palette, passes = parse(data)
    channels = CHANNELS[colour]
    pixels = np.empty((height, width, channels), dtype=np.uint8)
    start = 0
    for left, top, dx, dy, columns, rows, row_bytes in passes:
        end = start + rows * (row_bytes + 1)
        samples = _samples(_unfilter(raw[start:end], rows, row_bytes,
                                     max(channels * depth // 8, 1)), depth, columns, colour)
        pixels[top::dy, left::dx] = samples.reshape(rows, columns, channels)
        start = end
    if colour == 0:
        return np.repeat(pixels, 3, axis=2)
    if colour == 4:
        return np.repeat(pixels[:, :, :1], 3, axis=2)
    if colour == 6:
        return np.ascontiguousarray(pixels[:, :, :3])
    if colour == 3:
        return palette[np.minimum(pixels[:, :, 0], len(palette) - 1)]
    return pixels


def _cubic(x: np.ndarray, a: float = -0.5) -> np.ndarray:
    x = np.abs(x)
    return np.where(x < 1, ((a + 2) * x - (a + 3)) * x * x + 1,
                    np.where(x < 2, (((x - 5) * x + 8) * x - 4) * a, 0.0))


# Rows that are resized together, as one product of their weights and the source rows near them.
RESIZED_ROWS = 16


def _resample(image: np.ndarray, size: int, low: int, high: int) -> np.ndarray:
    """Rows low..high-1 of the image resized along its first axis to ``size`` rows.

    Antialiased bicubic; only the source rows near the wanted ones are read, so the
    work grows with what is wanted, not with the product of old and new size.
    """
    scale = len(image) / size
    wide = max(scale, 1.0)
    source = image.reshape(len(image), -1)
    out = np.empty((high - low, source.shape[1]))
    for start in range(low, high, RESIZED_ROWS):
        centres = (np.arange(start, min(start + RESIZED_ROWS, high)) + 0.5) * scale
        first = max(int(np.floor(centres[0] - 2 * wide)), 0)
        last = min(int(np.ceil(centres[-1] + 2 * wide)), len(image))
        weights = _cubic((np.arange(first, last) + 0.5 - centres[:, None]) / wide)
        weights /= weights.sum(axis=1, keepdims=True)
        out[start - low:start - low + len(centres)] = weights @ source[first:last].astype(float)
    return out.reshape(high - low, *image.shape[1:])


def resize_bicubic(image: np.ndarray, width: int, height: int,
                   window: tuple[int, int, int, int] | None = None) -> np.ndarray:
    """Separable bicubic resize (a = -0.5, antialiased when shrinking) to uint8.

    ``window`` (left, top, right, bottom) asks for that part of the result only.
    """
    left, top, right, bottom = window or (0, 0, width, height)
    rows = _resample(image, height, top, bottom)
    out = _resample(rows.transpose(1, 0, 2), width, left, right).transpose(1, 0, 2)
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def encode_rgb(pixels: np.ndarray) -> bytes:
    """Encode an (height, width, 3) uint8 array as a PNG file."""
    pixels = np.ascontiguousarray(pixels, dtype=np.uint8)
    height, width, _ = pixels.shape
    rows = np.concatenate([np.zeros((height, 1), dtype=np.uint8),
                           pixels.reshape(height, width * 3)], axis=1)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return (struct.pack(">I", len(body)) + kind + body
                + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF))

    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return (SIGNATURE + chunk(b"IHDR", header)
            + chunk(b"IDAT", zlib.compress(rows.tobytes(), 6)) + chunk(b"IEND", b""))


class PngCodec:
    """The default image codec of the image jobs.

    A codec for another format offers the same two methods. Both raise an exception for
    bytes that are not a complete image of the format.
    """

    def probe(self, data: bytes) -> tuple[int, int, int]:
        """(width, height, channels), after checking the whole image."""
        return info(data)

    def decode(self, data: bytes) -> np.ndarray:
        """(height, width, 3) uint8 colour pixels."""
        return decode_rgb(data)
