"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df, random_text
from tillhouse.llm import jobs
from tillhouse.llm.batches import TextBuffer
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.crf import LinearChainCRF
from tillhouse.llm.secret_examples import training_examples
from tillhouse.llm.secret_scan import fit_secret_scanner
from tillhouse.session import checkpoint

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def path_scores(emissions, transitions):
    return {
        path: emissions[range(len(path)), path].sum()
        + transitions[(0, *path), (*path, 0)].sum()
        for path in product(range(3), repeat=len(emissions))
    }


@pytest.fixture(scope="module")
def scanner(spark):
    return fit_secret_scanner(
        make_documents_df(
            spark, [(i, random_text(i)) for i in range(200)] + EDGE_CASE_ROWS
        )
    )


@pytest.mark.parametrize("spread", [1, 10])
def test_decode_returns_highest_scoring_path(spread):
    rng = np.random.default_rng(spread)
    offsets = np.array([0, 5, 5, 6, 12])
    for _ in range(20):
        emissions = rng.normal(0, spread, (12, 3))
        model = LinearChainCRF(np.zeros((1, 3)), rng.normal(0, 1, (3, 3)))
        states = model.decode(emissions, offsets)
        for start, stop in [(0, 5), (5, 6), (6, 12)]:
            scores = path_scores(emissions[start:stop], model.transitions)
            assert tuple(states[start:stop]) == max(scores, key=scores.get)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.integers(4, size=(2, 6))
    states = np.array([1, 2, 0, 1, 1, 2])
    offsets = np.array([0, 4, 6])
    model = LinearChainCRF(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))

    def compute_loss():
        total = 0
        for start, stop in zip(offsets, offsets[1:]):
            scores = path_scores(
                model.emissions(features[:, start:stop]), model.transitions
            )
            total += (
                np.logaddexp.reduce(list(scores.values()))
                - scores[tuple(states[start:stop])]
            )
        return total

    for weights, gradients in zip(
        [model.weights, model.transitions], model.gradients(features, states, offsets)
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_tagger_has_high_precision_and_recall_on_unseen_lines(scanner):
    examples = training_examples([random_text(-i) for i in range(1, 50)], 2000, seed=1)
    predicted = set(
        zip(
            *(
                array.tolist()
                for array in scanner.tag(
                    TextBuffer(pa.array([example.text for example in examples]))
                )
            )
        )
    )
    expected = {
        (row, example.start, example.end)
        for row, example in enumerate(examples)
        if example.start < example.end
    }
    assert len(predicted & expected) > 0.93 * max(len(expected), len(predicted))


def test_crf_detects_secrets_missed_by_patterns_and_ignores_prose(scanner):
    secret = "ghp_Zq7Lw2Xn9Rt4Vy6Kp1Ms8Hd3Jg5Bc0Fa"
    texts = [f"été 🙂 {secret} sü", "pwd: Tr0ub4dor3xQ9", "token = 0123456789abcdef"]
    scan_results = scanner.scan(
        pa.array([*texts, f"Keep a secret. {random_text(-1, 9000)}"], pa.binary())
    )
    actual = [
        [tuple(span.values()) for span in spans] for spans in scan_results.to_pylist()
    ]
    assert actual == [
        [("tagged", 6, 6 + len(secret))],
        [("tagged", 5, 18)],
        find_reference_spans(texts[2]),
        [],
    ]


def test_pattern_spans_match_brute_force_on_edge_cases(spark, scanner):
    rng = random.Random(0)
    fragments = [
        "API_key",
        "token",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        "AKIA",
        "0123456",
        "abcdef",
        "é🙂",
        "\n",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=40))) for i in range(400)
    ] + EDGE_CASE_ROWS
    rows += [
        (400, f"{LONG_TEXT} AKIA{'X' * 14} AKIA{'X' * 13} {'a' * 15} {'a' * 16}"),
        (401, "a1/" * 20_000),
    ]
    scanned_df = make_documents_df(spark, rows).select(
        "doc_id", scanner.spans().alias("spans")
    )
    expected = [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    assert_rows_equal(
        scanned_df, expected, "doc_id", "filter(spans, span -> span.kind <> 'tagged')"
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        empty_df.select(
            fit_secret_scanner(empty_df, examples=200, steps=5).spans()
        ).collect()
        == []
    )


def test_texts_without_tokens_have_no_spans(scanner):
    assert scanner.scan(pa.array([b"", b" ?! "])).to_pylist() == [[], []]


def test_job_reports_all_pattern_matches_with_few_extra_spans(spark, sample_shop):
    expected = []
    for doc_id, text in (
        read_corpus_table(spark, sample_shop, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        spans = find_reference_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind, *_ in REFERENCE_PATTERNS
                ),
                digest,
            )
        )
    findings_df = checkpoint(jobs.secret_findings(spark, sample_shop))
    assert_rows_equal(findings_df.drop("spans"), expected)
    assert findings_df.filter("sha2(spans, 256) <> base_sha256").count() < 0.01 * len(
        expected
    )
