"""Decode nested encodings in a text, mapping each decoded character back to its source range."""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import zstandard
from xxhash import xxh3_128_digest

Range = tuple[int, int]

# Invisible characters and ASCII homoglyphs (spaces, full-width forms and mathematical letters).
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_LOOK_ALIKE = "\u00a0\u2000-\u200a\u202f\u3000\uff01-\uff5e\U0001d400-\U0001d7ff"

_URL = re.compile("%[0-9A-Fa-f]{2}(?:%[89ABab][0-9A-Fa-f])*")
_UNICODE = re.compile(
    r"\\(?:u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|x[0-9A-Fa-f]{2}|[\\/\"'])"
    r"|&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|amp|quot|apos|equals|colon);"
    f"|[{_INVISIBLE}{_LOOK_ALIKE}]"
)
# The shortest secret is 12 bytes. Lines of 60 or more characters are treated as wrapped, as in MIME and PEM.
_BASE64_RUN = "[A-Za-z0-9+/_-]{16}"
_BASE64 = re.compile(
    rf"(?={_BASE64_RUN})(?:[A-Za-z0-9+/_-]{{60,}}+\r?\n(?=[A-Za-z0-9+/_-]))*+[A-Za-z0-9+/_-]++=*"
)
_URL_SAFE_ALPHABET = str.maketrans("-_", "+/", "=")
_LINE_BREAK = re.compile(r"\r?\n")
_HEX = re.compile("(?:[0-9A-Fa-f]{2}){12,}+")

# RE2-compatible prefilter that matches every text with a decodable layer.
ENCODED_HINT = "|".join([_URL.pattern, _UNICODE.pattern, _BASE64_RUN])

# Magic bytes and a size-limited decompression function for each compression format.
_COMPRESSIONS: dict[str, tuple[tuple[bytes, ...], Callable[[bytes, int], bytes]]] = {
    "gzip": (
        (b"\x1f\x8b\x08",),
        lambda data, size: zlib.decompressobj(31).decompress(data, size),
    ),
    "zlib": (
        (b"x\x01", b"x^", b"x\x9c", b"x\xda"),
        lambda data, size: zlib.decompressobj().decompress(data, size),
    ),
    "bzip2": (
        (b"BZh",),
        lambda data, size: bz2.BZ2Decompressor().decompress(data, size),
    ),
    "xz": (
        (b"\xfd7zXZ\x00",),
        lambda data, size: lzma.LZMADecompressor(memlimit=1 << 27).decompress(
            data, size
        ),
    ),
    "zstd": (
        (b"(\xb5/\xfd",),
        lambda data, size: zstandard.ZstdDecompressor().stream_reader(data).read(size),
    ),
}
_DAMAGED = (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError)
_OFFSET_STRIDE = 512


@dataclass(frozen=True, eq=False)
class Layer:
    """The original text, or the result of decoding the ``origin`` range of ``parent`` as ``encoding``."""

    text: str
    encoding: str | None = None
    parent: "Layer | None" = None
    origin: Range = (0, 0)
    to_parent: Callable[[int, int], Range] | None = None

    def to_source(self, start: int, end: int) -> Range:
        """Map a range in this layer to the corresponding range in the original text."""
        layer = self
        while layer.parent:
            (start, end), layer = layer.to_parent(start, end), layer.parent
        return start, end

    def encodings(self) -> list[str]:
        """Return the encodings decoded to reach this layer, outermost first."""
        path, layer = [], self
        while layer.parent:
            path.append(layer.encoding)
            layer = layer.parent
        return path[::-1]


def decode_layers(text: str, byte_budget: int) -> Iterator[tuple[Layer, bool]]:
    """Yield the text and its decoded layers breadth-first, until no decoder produces a new layer.

    Layers are deduplicated by content and source range, which breaks cycles and merges different orderings of
    independent decodings. Depth is unlimited. To guard against decompression bombs, the decoded layers share
    ``byte_budget``; a layer that exceeds the remaining budget is yielded with ``False`` and not decoded further.
    """
    queue, seen = deque([Layer(text)]), set()
    yield queue[0], True
    while queue:
        layer = queue.popleft()
        for child in _inner_layers(layer, byte_budget + 1):
            dedup_key = xxh3_128_digest(
                _to_bytes(child.text)
            ), child.text and child.to_source(0, len(child.text))
            if child.text and dedup_key not in seen:
                seen.add(dedup_key)
                size = len(_to_bytes(child.text))
                if within_budget := size <= byte_budget:
                    queue.append(child)
                    byte_budget -= size
                yield child, within_budget


def _inner_layers(layer: Layer, max_size: int) -> Iterator[Layer]:
    if layer.parent:
        yield from _decompress_layer(layer, max_size)
    yield from _unescape_layer(
        layer,
        "url",
        _URL,
        lambda escape: _to_text(bytes.fromhex(escape.replace("%", ""))),
    )
    yield from _unescape_layer(layer, "unicode", _UNICODE, _decode_escape)
    for match in _BASE64.finditer(layer.text):
        candidate = match[0]
        if not (
            candidate.isalpha() and (candidate[1:].islower() or candidate.isupper())
        ):
            yield from _base64_layers(layer, match)
            for hex_match in _HEX.finditer(layer.text, *match.span()):
                yield _bytes_layer(
                    layer, "hex", bytes.fromhex(hex_match[0]), hex_match.span(), 4
                )


def _decode_escape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] != "\\":
        return "" if escape in _INVISIBLE else unicodedata.normalize("NFKC", escape)
    character = chr(int(escape[2:], 16)) if escape[2:] else escape[1]
    return "\ufffd" if "\ud800" <= character <= "\udfff" else character


def _unescape_layer(
    layer: Layer, encoding: str, pattern: re.Pattern, decode: Callable[[str], str]
) -> Iterator[Layer]:
    """Unescape the entire layer, so that partially escaped secrets are still detected."""
    text, to_parent, changed_range = _replace(layer.text, pattern, decode)
    if text != layer.text:
        yield Layer(text, encoding, layer, changed_range, to_parent)


def _replace(
    text: str, pattern: re.Pattern, decode: Callable[[str], str]
) -> tuple[str, Callable[[int, int], Range], Range]:
    """Replace all matches and return the new text, a new-to-old range mapper, and the old range that changed."""
    parts, edits = [], [(0, 0, 0, 0)]
    for match in pattern.finditer(text):
        _, new_end, _, old_end = edits[-1]
        parts += text[old_end : match.start()], decode(match[0])
        new_start = new_end + match.start() - old_end
        edits.append((new_start, new_start + len(parts[-1]), *match.span()))

    def to_old_range(position: int) -> Range:
        _, new_end, old_start, old_end = edits[
            bisect_right(edits, position, key=lambda edit: edit[0]) - 1
        ]
        old_position = old_end + position - new_end
        return (
            (old_start, old_end)
            if position < new_end
            else (old_position, old_position + 1)
        )

    changed_range = edits[min(1, len(edits) - 1)][2], edits[-1][3]
    parts.append(text[changed_range[1] :])
    return (
        "".join(parts),
        lambda start, end: (to_old_range(start)[0], to_old_range(end - 1)[1]),
        changed_range,
    )


def _base64_layers(layer: Layer, match: re.Match) -> Iterator[Layer]:
    """Decode a base64 match at all four alignments, since it may have an unencoded prefix such as a path."""
    encoded, to_wrapped_range, _ = _replace(match[0], _LINE_BREAK, lambda _: "")
    digits = encoded.translate(_URL_SAFE_ALPHABET)
    for offset in range(4):
        decodable_end = len(digits) - ((len(digits) - offset) % 4 == 1)
        data = binascii.a2b_base64(digits[offset:decodable_end] + "==")

        def to_match_range(start: int, end: int, offset: int = offset) -> Range:
            return to_wrapped_range(
                offset + start,
                len(encoded) if offset + end >= len(digits) else offset + end,
            )

        yield _bytes_layer(layer, "base64", data, match.span(), 6, to_match_range)


def _bytes_layer(
    parent: Layer,
    encoding: str,
    data: bytes,
    origin: Range,
    bits_per_char: int,
    to_origin: Callable[[int, int], Range] = lambda start, end: (start, end),
) -> Layer:
    """Build a layer from bytes that were encoded at ``bits_per_char`` bits per character."""
    text = _to_text(data)
    to_byte_offset = _byte_offsets(text)

    def to_parent(start: int, end: int) -> Range:
        start, end = to_origin(
            8 * to_byte_offset(start) // bits_per_char,
            -(-8 * to_byte_offset(end) // bits_per_char),
        )
        return origin[0] + start, origin[0] + end

    return Layer(text, encoding, parent, origin, to_parent)


def _byte_offsets(text: str) -> Callable[[int], int]:
    """Return a function that maps a character position to its byte offset in constant time."""
    chunks = (text[i : i + _OFFSET_STRIDE] for i in range(0, len(text), _OFFSET_STRIDE))
    chunk_offsets = list(
        accumulate((len(_to_bytes(chunk)) for chunk in chunks), initial=0)
    )

    def to_byte_offset(position: int) -> int:
        chunk_index, remainder = divmod(position, _OFFSET_STRIDE)
        return chunk_offsets[chunk_index] + len(
            _to_bytes(text[position - remainder : position])
        )

    return to_byte_offset


def _decompress_layer(layer: Layer, max_size: int) -> Iterator[Layer]:
    """Decompress a layer, mapping every character to the whole stream. Truncated streams yield partial output."""
    header = _to_bytes(layer.text[:8])
    full_range = (0, len(layer.text))
    for codec, (signatures, decompress) in _COMPRESSIONS.items():
        if header.startswith(signatures):
            try:
                data = decompress(_to_bytes(layer.text), max_size)
            except _DAMAGED:
                continue
            yield Layer(
                _to_text(data), codec, layer, full_range, lambda start, end: full_range
            )


def _to_text(data: bytes) -> str:
    """Decode UTF-8, escaping invalid bytes as lone surrogates so that they round-trip."""
    return data.decode(errors="surrogateescape")


def _to_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")
