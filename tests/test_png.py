"""PNG checks, decoding, colour conversion and resizing on images built in the test."""

import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from capstan.functions import png


def make_png(pixels: np.ndarray, colour: int, filters=None) -> bytes:
    """Encode uint8 pixels (h, w, c) with the given colour type and row filters."""
    h, w = pixels.shape[:2]
    c = pixels.shape[2]
    rows = pixels.reshape(h, w * c).astype(np.int32)
    raw = bytearray()
    prior = np.zeros(w * c, dtype=np.int32)
    for y in range(h):
        kind = (filters or [0])[y % len(filters or [0])]
        line = rows[y]
        left = np.concatenate([np.zeros(c, np.int32), line[:-c]])
        upleft = np.concatenate([np.zeros(c, np.int32), prior[:-c]])
        if kind == 0:
            out = line
        elif kind == 1:
            out = line - left
        elif kind == 2:
            out = line - prior
        elif kind == 3:
            out = line - (left + prior) // 2
        else:
            pred = []
            for a, b, cc in zip(left, prior, upleft):
                p = a + b - cc
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - cc)
                pred.append(a if pa <= pb and pa <= pc else (b if pb <= pc else cc))
            out = line - np.array(pred)
        raw.append(kind)
        raw.extend((out & 0xFF).astype(np.uint8).tobytes())
        prior = line

    def chunk(kind, body):
        return (struct.pack(">I", len(body)) + kind + body
                + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF))

    header = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return (png.SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(bytes(raw)))
            + chunk(b"IEND", b""))


def test_all_row_filters_decode_exactly():
    rng = np.random.default_rng(1)
    pixels = rng.integers(0, 256, size=(7, 5, 3), dtype=np.uint8)
    data = make_png(pixels, 2, filters=[0, 1, 2, 3, 4])
    assert np.array_equal(png.decode_rgb(data), pixels)
    assert png.info(data) == (5, 7, 3)


def test_grey_and_alpha_are_converted_to_colour():
    grey = np.arange(12, dtype=np.uint8).reshape(3, 4, 1)
    assert np.array_equal(png.decode_rgb(make_png(grey, 0)), np.repeat(grey, 3, axis=2))
    rgba = np.dstack([np.full((2, 2, 3), 9, np.uint8), np.zeros((2, 2, 1), np.uint8)])
    assert png.info(make_png(rgba, 6))[2] == 4
    assert np.array_equal(png.decode_rgb(make_png(rgba, 6)), rgba[:, :, :3])


@pytest.mark.parametrize("damage", ["truncate", "checksum", "signature", "no_end", "short_data"])
def test_damaged_files_are_rejected(damage):
    # Deliberately corrupted image bytes, made up for the test.
    good = make_png(np.zeros((4, 4, 3), np.uint8), 2)
    if damage == "truncate":
        bad = good[:-20]
    elif damage == "checksum":
        bad = good[:30] + bytes([good[30] ^ 0xFF]) + good[31:]
    elif damage == "signature":
        bad = b"GIF89a" + good[6:]
    elif damage == "no_end":
        bad = good[:-12]
    else:
        body = zlib.compress(b"\x00" * 5)
        chunk = (struct.pack(">I", len(body)) + b"IDAT" + body
                 + struct.pack(">I", zlib.crc32(b"IDAT" + body) & 0xFFFFFFFF))
        ihdr_end = 8 + 8 + 13 + 4
        bad = good[:ihdr_end] + chunk + good[-12:]
    with pytest.raises(png.PngError):
        png.parse(bad)


def test_encoder_round_trip():
    pixels = np.random.default_rng(2).integers(0, 256, (6, 9, 3), dtype=np.uint8)
    assert np.array_equal(png.decode_rgb(png.encode_rgb(pixels)), pixels)


def test_a_window_of_a_resized_image_equals_that_part_of_the_whole():
    pixels = np.random.default_rng(4).integers(0, 256, (40, 90, 3), dtype=np.uint8)
    whole = png.resize_bicubic(pixels, 70, 55)
    part = png.resize_bicubic(pixels, 70, 55, (10, 5, 50, 45))
    assert np.array_equal(part, whole[5:45, 10:50])


def test_an_image_is_resized_in_few_products_of_many_rows(monkeypatch):
    products, weigh = [], png._cubic
    monkeypatch.setattr(png, "_cubic", lambda x: products.append(x.shape) or weigh(x))
    ramp = np.repeat(np.arange(0, 200, 20, dtype=np.uint8), 30).reshape(10, 10, 3)
    out = png.resize_bicubic(ramp, 250, 250)
    assert len(products) <= 40
    assert (np.diff(out[25:-25, :, 0].astype(int), axis=0) >= 0).all()
    assert out[112, 0, 0] == 80 and out[137, 9, 2] == 100


def test_interlaced_images_decode():
    pixels = np.random.default_rng(6).integers(0, 256, (11, 13, 3), dtype=np.uint8)
    for height, width in [(11, 13), (1, 1), (3, 2)]:
        part = pixels[:height, :width]
        raw = b"".join(b"\0" + row.tobytes() for left, top, dx, dy in png.INTERLACED
                       for row in part[top::dy, left::dx] if row.size)
        data = _png(width, height, 8, 2, raw, interlace=1)
        assert png.info(data) == (width, height, 3)
        assert np.array_equal(png.decode_rgb(data), part)


@settings(max_examples=60, deadline=None)
@given(height=st.integers(1, 9), width=st.integers(1, 9),
       colour=st.sampled_from([0, 2, 4, 6]),
       filters=st.lists(st.integers(0, 4), min_size=1, max_size=5),
       seed=st.integers(0, 2**32 - 1))
def test_decoder_inverts_every_filter_and_colour_type(height, width, colour, filters, seed):
    channels = {0: 1, 2: 3, 4: 2, 6: 4}[colour]
    pixels = np.random.default_rng(seed).integers(0, 256, (height, width, channels),
                                                  dtype=np.uint8)
    data = make_png(pixels, colour, filters)
    assert png.info(data) == (width, height, {0: 1, 2: 3, 4: 2, 6: 4}[colour])
    expected = {0: np.repeat(pixels, 3, axis=2), 2: pixels,
                4: np.repeat(pixels[:, :, :1], 3, axis=2), 6: pixels[:, :, :3]}[colour]
    assert np.array_equal(png.decode_rgb(data), expected)


def _png(width, height, depth, colour, raw, palette=None, interlace=0):
    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlace)
    return (png.SIGNATURE + chunk(b"IHDR", header) + (chunk(b"PLTE", palette) if palette else b"")
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_other_bit_depths_decode():
    deep = png.decode_rgb(_png(2, 1, 16, 0, b"\0" + bytes([200, 1, 7, 255])))
    assert deep[0].tolist() == [[200] * 3, [7] * 3]
    bits = png.decode_rgb(_png(3, 1, 1, 0, b"\0" + bytes([0b10100000])))
    assert bits[0, :, 0].tolist() == [255, 0, 255]
    indexed = png.decode_rgb(_png(2, 1, 4, 3, b"\0" + bytes([0x01]), bytes(range(6))))
    assert indexed[0].tolist() == [[0, 1, 2], [3, 4, 5]]


@pytest.mark.parametrize("data", [
    _png(1, 1, 8, 3, b"\0\0", bytes(4)),   # a palette that is cut off
    _png(1, 1, 8, 0, b"\x09\0"),           # a row filter that doesn't exist
])
def test_faulty_images_are_found_when_validated(data):
    with pytest.raises(png.PngError):
        png.parse(data)
