"""Test secret scanning against a Python regex and entropy reference. All credentials are fake."""

from __future__ import annotations

import base64
import math
import random
import re
import string
from collections import Counter
from pathlib import Path

import pyspark.ml
import pytest
from pyspark.sql.functions import col

from dockcast.llm import secrets
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    get_physical_plan,
)

# Fake test credentials; none of them grants access to anything.
HEX = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
RANDOM_KEY = "zQ3vR8kLp1Xw7NbT5yHc2MfJ9sGd4Ua6"
FRAGMENTS = [
    "password=",
    "Token : '",
    'API_KEY"=',
    "secret=",
    "passwd:",
    "hunter2",
    "longenough1",
    "AKIA",
    "Q7ZP4M2XW9RT",
    HEX,
    HEX[:21].upper(),
    RANDOM_KEY,
    " ",
    " ",
    "\n",
    '"',
    "é😀",
    "=",
    "aaaaaaaa",
    "/",
    "/example/",
    "_",
]


def max_window_entropy(candidate: str, window: int) -> float:
    window_counts = (
        Counter(candidate[i : i + window]) for i in range(len(candidate) - window + 1)
    )
    return max(
        -sum(n / window * math.log2(n / window) for n in w.values())
        for w in window_counts
    )


def plain_spans(text: str, group: int = 2) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (*m.span(group), 0)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        (*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    spans += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]

    def is_allowed(candidate: str) -> bool:
        return any(re.search(pattern, candidate) for pattern in secrets.ALLOW_LIST)

    chars = list(text)
    for m in re.finditer(f"[A-Za-z0-9+_-]{{{secrets.MIN_SEGMENT},}}", text):
        if is_allowed(m[0]):
            start = m.start() - text.endswith("/", 0, m.start())
            end = m.end() + text.startswith("/", m.end())
            chars[start:end] = " " * (end - start)
    entropy_spans = [
        (*m.span(), rank)
        for rank, rule in enumerate(secrets.CLASSES, start=3)
        for m in re.finditer(
            f"[{re.escape(rule.alphabet)}]{{{rule.window},}}", "".join(chars)
        )
        if not is_allowed(m[0])
        and max_window_entropy(m[0], rule.window) >= rule.threshold - 1e-9
    ]
    for start, end, rank in sorted(
        entropy_spans, key=lambda span: (span[0], -span[1], span[2])
    ):
        if not any(a <= start and end <= b for a, b, _ in spans):
            spans.append((start, end, rank))
    kinds = [rule.kind for rule in (*secrets.PATTERNS, *secrets.CLASSES)]
    return [
        (kinds[rank], a, b) for a, b, rank in sorted(spans, key=lambda s: (s[0], s[2]))
    ]


def collect_secret_spans(spark, *texts, **options):
    rows = collect_by_doc_id(
        secrets.scan_secrets(documents(spark, enumerate(texts)), **options)
    )
    return [[tuple(span) for span in rows[i].spans] for i in range(len(texts))]


def test_spans_match_reference_scan(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(400)]
    texts += ['token=secret="abcdefghij"', f"😀 {HEX} " * 300, RANDOM_KEY[:22].lower()]
    expected = [plain_spans(text) for text in texts]
    assert len({kind for spans in expected for kind, _, _ in spans}) == 8
    assert collect_secret_spans(spark, *texts) == expected


def test_whole_matches_include_key_name_but_check_value_length(spark):
    texts = [f'😀 Token = "{HEX}"', "password = hunter2", "my_api_key:longenough1"]
    assert collect_secret_spans(spark, *texts, whole_matches=True) == [
        [("assign", 2, 51), ("hex", 11, 51)],
        [],
        [("assign", 3, 22)],
    ]


@pytest.mark.parametrize("rule", secrets.CLASSES, ids=lambda rule: rule.kind)
def test_incremental_entropy_matches_brute_force(spark, rule):
    rng = random.Random(1)
    alphabets = [rule.alphabet[: rng.randint(1, len(rule.alphabet))] for _ in range(40)]
    candidates = [
        "".join(rng.choices(alphabet, k=rule.window + i))
        for i, alphabet in enumerate(alphabets)
    ]
    docs = documents(spark, enumerate(candidates))
    for candidate, peak in docs.select(
        "text", secrets.peak_entropy(col("text"), rule)
    ).collect():
        assert peak == pytest.approx(
            max_window_entropy(candidate, rule.window), abs=1e-9
        )


def test_sliding_window_detects_key_in_low_entropy_padding(spark):
    padded = "x" * 200 + RANDOM_KEY + "x" * 200
    assert max_window_entropy(padded, len(padded)) < 1
    assert collect_secret_spans(spark, padded) == [[("entropy_base64", 0, 432)]]


@pytest.mark.parametrize(
    ("alphabet", "lengths"),
    [
        (string.ascii_lowercase, (24, 32, 40)),
        (string.ascii_letters + "+/", (16, 20, 23)),
    ],
    ids=["lower_case", "short_mixed_case"],
)
def test_random_keys_are_redacted(spark, alphabet, lengths):
    # The keys are synthetic test data.
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(alphabet + string.digits, k=size)) for size in lengths * 300
    ]
    rows = collect_by_doc_id(secrets.redact_secrets(documents(spark, enumerate(keys))))
    redacted_counts = Counter(
        len(key) for i, key in enumerate(keys) if rows[i].text == "[SECRET]"
    )
    assert min(redacted_counts[size] for size in lengths) >= 0.97 * 300


def test_short_identifiers_are_not_flagged(spark):
    identifiers = "getHTTPResponseCode XMLHttpRequestUpload sha256withrsaencryption x86_64-linux-gnu"
    assert collect_secret_spans(spark, identifiers) == [[]]


def test_preserves_urls_paths_and_identifiers_but_redacts_embedded_key(spark):
    clean_texts = [
        "https://en.wikipedia.org/wiki/World_War_II_in_Europe",
        "/usr/lib/x86_64-linux-gnu/libQt5Core",
        "ISO-8859-1/UTF-16LE",
        "convertUtf8ToBase64",
    ]
    texts = [*clean_texts, f"https://host.test/example/{RANDOM_KEY}/download"]
    redacted_rows = collect_by_doc_id(
        secrets.redact_secrets(documents(spark, enumerate(texts)))
    )
    expected = [*clean_texts, "https://host.test/example/[SECRET]/download"]
    assert [row.text for _, row in sorted(redacted_rows.items())] == expected


def test_false_positive_rate_is_low_on_real_code_identifiers(spark):
    code = " ".join(
        path.read_text() for path in Path(pyspark.ml.__file__).parent.glob("*.py")
    )
    identifiers = sorted(set(re.findall(r"[A-Za-z0-9+/_-]{16,}", code)))
    assert len(identifiers) > 500 and sum(
        map(bool, collect_secret_spans(spark, *identifiers))
    ) < 0.02 * len(identifiers)


def test_long_texts_with_many_candidates_are_fully_scanned(spark):
    rng = random.Random(9)
    hashes = [rng.randbytes(20).hex() for _ in range(5_000)]
    texts = [
        " ".join(hashes),
        " ".join(hashes[:1_000]).upper(),
        base64.b64encode(rng.randbytes(30_000)).decode(),
        "aB1" * 10_000,
    ]
    assert collect_secret_spans(spark, *texts) == list(map(plain_spans, texts))


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    uuid = "3f2504e0-4f89-41d3-9a0c-7b05e82c6d1f"
    benign_text = f"{uuid} the/quick/brown_fox-jumps QuickBrownFoxJumpsOver2"
    assert collect_secret_spans(spark, benign_text) == [[]]
    assert collect_secret_spans(spark, benign_text, allow_list=[]) != [[]]
    assert collect_secret_spans(spark, f"{RANDOM_KEY} {HEX}", allow_list=["."]) == [
        [("hex", 33, 73)]
    ]


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    texts = [f'é token = "{HEX}" and {RANDOM_KEY}', f"{HEX} {HEX}.", "clean"]
    redacted_df = secrets.redact_secrets(documents(spark, enumerate(texts)))
    assert [row.text for _, row in sorted(collect_by_doc_id(redacted_df).items())] == [
        'é token = "[SECRET]" and [SECRET]',
        "[SECRET] [SECRET].",
        "clean",
    ]
    assert secrets.scan_secrets(redacted_df).where("size(spans) > 0").isEmpty()


def test_edge_case_rows_pass_through_unchanged(spark):
    docs = make_edge_case_documents(spark)
    assert [row.spans for row in secrets.scan_secrets(docs).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    redacted_df = secrets.redact_secrets(docs)
    assert redacted_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert redacted_df.collect() == docs.collect()
    assert secrets.scan_secrets(documents(spark, [])).isEmpty()


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(secrets.scan_secrets(make_edge_case_documents(spark)))
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
