"""Detect and mask credentials in text, including within nested URL, Unicode, base64, hex and compression layers.

Each row is processed independently, so scanning needs no shuffle. A vectorised regex prefilter skips texts that
contain neither a secret nor anything to decode.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tillflow.llm.decoding import ENCODED_HINT, decode_layers
from tillflow.llm.documents import apply_text_edits, select_texts, select_texts_with_row

MASK = "[secret]"
# Marks encoded data that exceeds the decoding budget and so cannot be verified as free of secrets.
OPAQUE = "opaque"

# Maps each kind of secret to a regex whose last group captures the secret, and that group's minimum length.
_DETECTORS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}
KINDS = (*_DETECTORS, OPAQUE)

_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in _DETECTORS.items()
]
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in _DETECTORS.values()), ENCODED_HINT]
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encodings": pa.list_(pa.string()),
    }
)
_ALLOWANCE = 16 << 20
_ALLOWANCE_PER_CHARACTER = 32


class Finding(NamedTuple):
    """A detected secret's kind, code point range (end exclusive) and encoding layers (outermost first)."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def scan_secrets(docs: DataFrame, whole_matches: bool = False) -> DataFrame:
    """Return ``(doc_id, spans)`` with the findings from :func:`find_secrets` for every row, regardless of its id.

    A null or empty text has no spans.
    """

    @arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [
            find_secrets(text, whole_matches) if text else []
            for text in _prefilter_texts(texts)
        ]
        return pa.array(findings, pa.list_(_SPAN_TYPE))

    return select_texts(docs).select("doc_id", scan_batch("text").alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Return every row of ``docs`` with secrets replaced by :data:`MASK`. Rows without secrets are unchanged."""

    @arrow_udf("string")
    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _mask_text(text) for text in _prefilter_texts(texts)], pa.string()
        )

    return apply_text_edits(select_texts_with_row(docs), mask_batch("text"))


def find_secrets(text: str, whole_matches: bool = False) -> list[Finding]:
    """Find secrets in a text and all its decoded layers, sorted by start, kind (in :data:`KINDS` order) and end.

    Detects values assigned to a password, secret, token or API key, access key ids, and long hexadecimal strings.
    An encoded secret is reported at the source range that encodes it, and each range is reported once per kind.
    For an assignment, the range covers only the value. With ``whole_matches``, it starts at the key name instead.
    """
    group = 0 if whole_matches else 1
    encodings_by_span: dict[tuple[str, int, int], list[str]] = {}
    for layer, is_decoded in decode_layers(
        text, _ALLOWANCE + _ALLOWANCE_PER_CHARACTER * len(text)
    ):
        if not is_decoded:
            encodings_by_span.setdefault(
                (OPAQUE, *layer.parent.to_source(*layer.origin)), layer.encodings()
            )
            continue
        for kind, pattern, min_length in _PATTERNS:
            for match in pattern.finditer(layer.text):
                if len(match[1]) >= min_length:
                    encodings_by_span.setdefault(
                        (kind, *layer.to_source(*match.span(group))), layer.encodings()
                    )
    findings = [
        Finding(*span, encodings) for span, encodings in encodings_by_span.items()
    ]
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text, or None if the prefilter rules out any finding."""
    matches = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return (
        texts[i].as_py() if is_match else None for i, is_match in enumerate(matches)
    )


def _mask_text(text: str) -> str | None:
    """Return the masked text, or None if there is nothing to mask. Overlapping secrets share one mask."""
    parts, cursor = [], 0
    for _, start, end, _ in find_secrets(text):
        if start >= cursor:
            parts += text[cursor:start], MASK
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None
