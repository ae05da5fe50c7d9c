"""Test secret scanning against reference regexes and deliberately encoded secrets. All credentials here are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    load_texts,
)
from tillflow.llm import decoding, plans
from tillflow.llm.decoding import Layer, decode_layers
from tillflow.llm.secret_scan import MASK, find_secrets, mask_secrets, scan_secrets

ASSIGNMENT = 'password = "Made.Up-42"'
ACCESS_KEY = "AKIA" + "MADEUP00" * 2

ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(rf"\u{ord(character):04x}" for character in text),
    "entities": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "full width": lambda text: text.translate(
        {code: code + 0xFEE0 for code in range(0x21, 0x7F)}
    ),
    "invisible": "\N{ZERO WIDTH SPACE}".join,
    "hex": lambda text: text.encode().hex().upper(),
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "url-safe": lambda text: base64.urlsafe_b64encode(b"\xff\xfe" + text.encode())
    .decode()
    .rstrip("="),
    "mail": lambda text: base64.encodebytes(b"." * 50 + text.encode()).decode().strip(),
} | {
    codec.__name__: lambda text, codec=codec: base64.b64encode(
        codec.compress(text.encode())
    ).decode()
    for codec in (gzip, zlib, bz2, lzma, zstandard)
}


def reference_spans(text: str, group: int = 2) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(group))
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    "text",
    [
        f"🙂é {ASSIGNMENT} and API_KEY':'{'ab12' * 6}' or apikey={ACCESS_KEY}",
        "token=token: abcdefgh secret=short passwd  :  sixsix",
        f"{ACCESS_KEY[:-1]} {'f' * 23} {'f' * 24} ſecret=abcdefgh to\N{KELVIN SIGN}en=abcdefgh",
    ],
)
def test_plaintext_findings_match_reference_regexes(text):
    assert [
        finding[:3] for finding in find_secrets(text) if not finding.encodings
    ] == reference_spans(text)


@settings(database=None, deadline=None, max_examples=150)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=3))
def test_secret_in_nested_encodings_is_detected_within_encoded_span(encodings):
    encoded = ASSIGNMENT
    for encoding in encodings:
        encoded = ENCODERS[encoding](encoded)
    findings = [
        finding
        for finding in find_secrets(f"café: {encoded} (end)")
        if finding.kind == "assign"
    ]
    assert findings and all(
        6 <= finding.start < finding.end <= 6 + len(encoded) for finding in findings
    )


def test_encoded_secret_maps_to_exact_source_span():
    text = "é?q=caf%C3%A9&token%3Dab%2Fcd%252Bef&x=1"
    assert [
        (text[start:end], encodings) for _, start, end, encodings in find_secrets(text)
    ] == [("ab%2Fcd%252Bef", ["url"] * 2)]
    text = "see host/v1/" + ENCODERS["base64"](f"é {ACCESS_KEY} and the rest")
    [(kind, start, end, encodings)] = find_secrets(text)
    assert (kind, base64.b64decode(text[start:end] + "=").decode(), encodings) == (
        "access",
        ACCESS_KEY,
        ["base64"],
    )


def test_decoding_depth_is_unlimited_and_duplicate_blobs_are_each_reported():
    findings = find_secrets("token%" + "25" * 300 + "3Dabcdefgh")
    assert [finding.encodings for finding in findings if finding.kind == "assign"] == [
        ["url"] * 301
    ]
    assert len(find_secrets(" ".join([ENCODERS["gzip"](ASSIGNMENT)] * 3))) == 3


def test_cyclic_decoding_terminates(monkeypatch):
    def reverse(layer: Layer, _: int) -> list[Layer]:
        return [
            Layer(
                layer.text[::-1],
                "mirror",
                layer,
                (0, 3),
                lambda start, end: (3 - end, 3 - start),
            )
        ]

    monkeypatch.setattr(decoding, "_inner_layers", reverse)
    assert [layer.text for layer, _ in decode_layers("abc", 10**9)] == [
        "abc",
        "cba",
        "abc",
    ]


def test_decompression_bomb_is_reported_as_opaque():
    bomb = ENCODERS["bz2"](" " * (40 << 20))
    assert find_secrets(f"a {bomb} b") == [
        ("opaque", 2, 2 + len(bomb), ["base64", "bzip2"])
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"%\\u&#;=\n1fAé",
                "%C3",
                "%A9",
                "\\ud800",
                "H4sI",
                "eJw",
                "QUJD" * 16,
                "\xad",
            ]
        )
    )
)
def test_malformed_encodings_do_not_raise(parts):
    text = "".join(parts)
    assert all(
        0 <= finding.start < finding.end <= len(text) for finding in find_secrets(text)
    )


def test_masking_redacts_encoded_secrets_and_preserves_clean_texts(spark):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        "100% sure: " + ENCODERS["base64"]("nothing to see in here"),
    ]
    secret_texts = [
        f"token={'ab12' * 8}, {ACCESS_KEY}.",
        *(f"é {encode(ASSIGNMENT)} b" for encode in ENCODERS.values()),
    ]
    masked_df = mask_secrets(documents(spark, clean_texts + secret_texts))
    texts = [text for _, text in sorted(collect_by_doc_id(masked_df, "text").items())]
    assert texts[: len(clean_texts) + 1] == [*clean_texts, f"token={MASK}, {MASK}."]
    assert all(MASK in text for text in texts[len(clean_texts) :])
    assert scan_secrets(masked_df).filter("size(spans) > 0").collect() == []


def test_report_matches_reference_on_sample_documents(spark, small_tables):
    report_df = plans.secret_report(spark, small_tables)
    actual = collect_by_doc_id(
        report_df, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    for doc_id, text in load_texts(small_tables).items():
        serialized = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_spans(text, group=0)
        )
        counts = [serialized.count(kind) for kind in ("assign", "access", "hex")]
        assert actual[doc_id] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        f"🙂 {ASSIGNMENT}",
        f"ApiKey={ACCESS_KEY} token:{'ab12' * 6}",
        "token%3Dmade-up",
        "token=short",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = plans.secret_report(spark, str(tmp_path))
    plaintext_spans = [
        "assign:2:24",
        "assign:0:27,access:7:27,assign:28:58,hex:34:58",
        "",
        "",
        "",
    ]
    digests = [
        hashlib.sha256(serialized.encode()).hexdigest()
        for serialized in plaintext_spans
    ]
    assert collect_by_doc_id(report_df, "base_sha256") == dict(enumerate(digests))
    assert collect_by_doc_id(report_df, "spans") == dict(enumerate(plaintext_spans)) | {
        2: "assign:0:15"
    }


def test_offset_mapping_is_exact_and_linear_for_many_secrets_in_one_layer(monkeypatch):
    prefix = "é 漢 🙂 token=".encode() + b"'"
    secret = b"made-up-value"
    copies = 2000
    line = prefix + secret + b"' \xff\n"
    input_lengths, to_bytes = [], decoding._to_bytes
    monkeypatch.setattr(
        decoding,
        "_to_bytes",
        lambda text: input_lengths.append(len(text)) or to_bytes(text),
    )
    text = (line * copies).hex().upper()
    starts = range(2 * len(prefix), len(text), 2 * len(line))
    findings = [finding for finding in find_secrets(text) if finding.kind == "assign"]
    assert findings == [
        ("assign", start, start + 2 * len(secret), ["hex"]) for start in starts
    ]
    assert sum(input_lengths) < 50 * len(text)
