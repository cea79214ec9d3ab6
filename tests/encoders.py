"""Minimal PNG and JPEG encoders for building test images with known pixel values."""

import itertools
import math
import struct
import zlib

import numpy as np


def png_chunk(chunk_type: bytes, payload: bytes) -> bytes:
    return (
        struct.pack(">I", len(payload))
        + chunk_type
        + payload
        + struct.pack(">I", zlib.crc32(chunk_type + payload))
    )


def _predict_png_byte(filter_type: int, left: int, above: int, upper_left: int) -> int:
    paeth = min(
        (left, above, upper_left),
        key=lambda value: abs(left + above - upper_left - value),
    )
    return (0, left, above, (left + above) // 2, paeth)[filter_type]


def encode_png(
    samples: np.ndarray,
    colour_type: int = 2,
    filters=range(5),
    palette: bytes | None = None,
) -> bytes:
    """Encode a (height, width, channels) byte array as a PNG, cycling through `filters` by scanline."""
    height, width, _ = samples.shape
    padded = np.pad(samples.astype(int), ((1, 0), (1, 0), (0, 0)))
    raw = bytearray()
    for y, filter_type in zip(range(height), itertools.cycle(filters)):
        raw.append(filter_type)
        for x in range(width):
            for sample, *neighbours in zip(
                padded[y + 1, x + 1], padded[y + 1, x], padded[y, x + 1], padded[y, x]
            ):
                raw.append((sample - _predict_png_byte(filter_type, *neighbours)) % 256)
    data = zlib.compress(raw)
    chunks = [
        (b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)),
        (b"gAMA", b"\0\0\xb1\x8f"),
    ]
    chunks += [(b"PLTE", palette)] if palette else []
    chunks += [(b"IDAT", data[:5]), (b"IDAT", data[5:]), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(png_chunk(*chunk) for chunk in chunks)


_ZIGZAG_ORDER = sorted(
    itertools.product(range(8), repeat=2),
    key=lambda yx: (sum(yx), yx[0] if sum(yx) % 2 else yx[1]),
)
_DCT_MATRIX = np.array(
    [
        [
            math.cos((2 * x + 1) * u * math.pi / 16) / (2 if u else math.sqrt(8))
            for x in range(8)
        ]
        for u in range(8)
    ]
)
# Each symbol's Huffman code is its index in this list, written as eight bits.
_HUFFMAN_SYMBOLS = [
    *range(12),
    0xF0,
    *(16 * zero_run + size for zero_run in range(1, 16) for size in range(1, 12)),
]


def _encode_segment(marker: int, payload: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def _encode_coefficient(zero_run: int, value: int) -> str:
    size = abs(value).bit_length()
    amplitude = (
        format(value if value > 0 else value + (1 << size) - 1, f"0{size}b")
        if size
        else ""
    )
    return format(_HUFFMAN_SYMBOLS.index(16 * zero_run + size), "08b") + amplitude


def _encode_block(pixels: np.ndarray, previous_dc: int) -> tuple[str, int]:
    coefficients = _DCT_MATRIX @ pixels @ _DCT_MATRIX.T
    dc, *ac_coefficients = (round(coefficients[yx]) for yx in _ZIGZAG_ORDER)
    bits = _encode_coefficient(0, dc - previous_dc)
    zero_run = 0
    for value in ac_coefficients:
        if value:
            bits += _encode_coefficient(15, 0) * (zero_run // 16) + _encode_coefficient(
                zero_run % 16, value
            )
        zero_run = 0 if value else zero_run + 1
    return bits + (_encode_coefficient(0, 0) if zero_run else ""), dc


def encode_jpeg(
    image: np.ndarray, subsampling: tuple[int, int] = (1, 1), restart_interval: int = 0
) -> bytes:
    """Encode a grayscale or RGB image as a maximum-quality baseline JPEG. `subsampling` is (vertical, horizontal)."""
    height, width = image.shape[:2]
    v_factor, h_factor = subsampling
    padding = ((0, -height % (8 * v_factor)), (0, -width % (8 * h_factor)), (0, 0))
    padded = np.pad(np.atleast_3d(image).astype(float), padding, "edge")
    planes = [(padded[..., 0] - 128, v_factor, h_factor)]
    if image.ndim == 3:
        luma = padded @ [0.299, 0.587, 0.114]
        chroma = [(padded[..., 2] - luma) / 1.772, (padded[..., 0] - luma) / 1.402]
        planes = [
            (luma - 128, v_factor, h_factor),
            *((plane[::v_factor, ::h_factor], 1, 1) for plane in chroma),
        ]

    mcus = list(
        itertools.product(
            range(len(padded) // (8 * v_factor)),
            range(padded.shape[1] // (8 * h_factor)),
        )
    )
    scan = b""
    for interval_index, interval_mcus in enumerate(
        itertools.batched(mcus, restart_interval or len(mcus))
    ):
        bits, last_dc = "", [0] * len(planes)
        for (row, column), (index, (plane, v_blocks, h_blocks)) in itertools.product(
            interval_mcus, enumerate(planes)
        ):
            for y, x in itertools.product(
                row * v_blocks + np.arange(v_blocks),
                column * h_blocks + np.arange(h_blocks),
            ):
                block, last_dc[index] = _encode_block(
                    plane[8 * y : 8 * y + 8, 8 * x : 8 * x + 8], last_dc[index]
                )
                bits += block
        bits += "1" * (-len(bits) % 8)
        scan += (
            bytes([0xFF, 0xD0 + (interval_index - 1) % 8]) if interval_index else b""
        )
        scan += int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\x00")

    dc_table, ac_table = (
        bytes([0] * 7 + [len(symbols)] + [0] * 8 + symbols)
        for symbols in (_HUFFMAN_SYMBOLS[:12], _HUFFMAN_SYMBOLS)
    )
    frame = [
        value
        for component_id, (_, v, h) in enumerate(planes, 1)
        for value in (component_id, 16 * h + v, 0)
    ]
    selectors = [
        value
        for component_id in range(1, len(planes) + 1)
        for value in (component_id, 0)
    ]
    segments = [
        (0xDB, bytes([0] + [1] * 64)),
        (0xC0, struct.pack(">BHHB", 8, height, width, len(planes)) + bytes(frame)),
        (0xC4, b"\x00" + dc_table + b"\x10" + ac_table),
        (0xDD, struct.pack(">H", restart_interval)),
        (0xDA, bytes([len(planes), *selectors, 0, 63, 0])),
    ]
    return (
        b"\xff\xd8"
        + b"".join(_encode_segment(*segment) for segment in segments)
        + scan
        + b"\xff\xd9"
    )
