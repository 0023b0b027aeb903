"""Secret detection using regex patterns, plus a conditional random field (CRF) for credentials the patterns miss.

The CRF assigns a BIO tag (begin, inside or outside) to each token, a run of letters and digits. Its features are
the token's shape, the surrounding punctuation and words, and how code-like the document is. Scanning takes a single
pass over the corpus with no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillhouse.llm import crf
from tillhouse.llm.batches import (
    LETTER_OR_DIGIT,
    TextBuffer,
    WordSpans,
    as_bytes,
    make_translation_table,
    map_texts,
    offsets_to_segment_ids,
)
from tillhouse.llm.corpus import collect_sample, sample_by_hash
from tillhouse.llm.secret_examples import Example, training_examples

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
FEATURE_BITS = 18
SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


class SecretPattern(NamedTuple):
    """A regex rule. `least` is the minimum length of `group`; `hint` is an RE2 prefilter with no false negatives."""

    expression: re.Pattern
    group: int
    least: int
    hint: str


ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
PATTERNS = {
    "assign": SecretPattern(
        re.compile(rf"""(?ai){ASSIGNMENT_PATTERN}\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        2,
        12,
        f"(?i){ASSIGNMENT_PATTERN}",
    ),
    "access": SecretPattern(re.compile("AKIA[A-Z0-9]+"), 0, 18, "AKIA"),
    "hex": SecretPattern(re.compile("[0-9a-f]{16,}"), 0, 16, "[0-9a-f]{16}"),
}
TAGGED_KIND = "tagged"
SPAN_KINDS = (*PATTERNS, TAGGED_KIND)

# Bit flags for the character classes present in a token.
DIGIT = 1
HEX_LETTER = 2
LOWER = 4
UPPER = 8
WIDE = 16
CHAR_CLASSES = make_translation_table(
    lambda byte: DIGIT * byte.isdigit()
    + (HEX_LETTER if byte in b"abcdef" else LOWER * byte.islower())
    + UPPER * byte.isupper()
    + WIDE * (not byte.isascii())
)
CASE_CLASSES = make_translation_table(lambda byte: byte.isdigit() + 2 * byte.isupper())
CODE_PUNCTUATION = make_translation_table(lambda byte: byte in b'=:;{}[]"_/')
LENGTH_BUCKETS = np.searchsorted(
    [2, 3, 4, 6, 8, 10, 12, 16, 20, 24, 32], np.arange(33), side="right"
)


@dataclass
class SecretScanner:
    model: crf.LinearChainCRF

    def spans(self, text: Column | str = "text") -> Column:
        """Return the secret spans in the full text: `kind`, `start` and exclusive `end` in code points.

        Spans are sorted by start, then kind. The kinds in PATTERNS are full regex matches, leftmost and non-overlapping
        within each kind. CRF spans are added as kind "tagged" unless contained in a regex match. A null or empty text
        has no spans. Each row is scanned independently, regardless of its other columns.
        """
        return map_texts(text, self.scan, SPANS_SCHEMA)

    def scan(self, texts: pa.Array) -> pa.Array:
        hint_masks = {
            kind: pc.match_substring_regex(texts, p.hint).to_numpy(False)
            for kind, p in PATTERNS.items()
        }
        rows, starts, ends = self.tag(TextBuffer(texts))
        span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        spans_by_row = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            np.any([np.diff(span_offsets) > 0, *hint_masks.values()], axis=0)
        ):
            content, row_slice = texts[row].as_py(), slice(
                span_offsets[row], span_offsets[row + 1]
            )
            matches = pattern_spans(
                content.decode(errors="replace"),
                [kind for kind in PATTERNS if hint_masks[kind][row]],
            )
            continuation_idx = np.flatnonzero(
                np.frombuffer(content, np.uint8) >> 6 == 0b10
            )
            char_offsets = [
                (pos - np.searchsorted(continuation_idx, pos)).tolist()
                for pos in (starts[row_slice], ends[row_slice])
            ]
            spans_by_row[row] = _merge_spans(
                matches,
                [(TAGGED_KIND, start, end) for start, end in zip(*char_offsets)],
            )
        return pa.array(spans_by_row, pa.list_(SPAN_TYPE))

    def tag(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the start and end byte offsets of each span in the CRF's best tag sequence."""
        words = texts.words(LETTER_OR_DIGIT)
        tags = self.model.decode(
            self.model.emissions(token_features(texts, words)), words.offsets
        )
        continues_span = np.zeros(len(tags) + 1, bool)
        continues_span[1:-1] = (tags[1:] == INSIDE) & (tags[:-1] != OUTSIDE)
        continues_span[words.offsets] = False
        first_idx, last_idx = (
            np.flatnonzero((tags != OUTSIDE) & ~mask)
            for mask in (continues_span[:-1], continues_span[1:])
        )
        rows = np.searchsorted(words.offsets, first_idx, side="right") - 1
        return (
            rows,
            words.starts[first_idx] - texts.offsets[rows],
            words.ends[last_idx] - texts.offsets[rows],
        )


def fit_secret_scanner(
    docs: DataFrame,
    max_documents: int = 1000,
    max_bytes: int = 8 << 20,
    examples: int = 8000,
    steps: int = 300,
) -> SecretScanner:
    """Train the CRF on `examples` synthetic lines, using a sample of `docs` as surrounding context.

    The sample is limited to `max_documents` untruncated texts and `max_bytes`, and regex matches are removed from it.
    Rows with a null id are not sampled. Falls back to a short built-in text if there are no documents.
    """
    sample = collect_sample(
        docs,
        sample_by_hash(docs.select("doc_id"), max_documents),
        max_bytes,
        max_bytes // 16,
    )
    texts = [
        content.decode(errors="replace")
        for content in as_bytes(sample["text"]).to_pylist()
    ]
    for pattern in PATTERNS.values():
        texts = [pattern.expression.sub(" ", text) for text in texts]
    return train(training_examples(texts, examples), steps)


def train(examples: list[Example], steps: int) -> SecretScanner:
    contents, starts, ends = zip(*examples)
    texts = TextBuffer(pa.array(contents))
    words = texts.words(LETTER_OR_DIGIT)
    rows = offsets_to_segment_ids(words.offsets)
    token_start = words.starts - texts.offsets[rows]
    start = np.array(starts)[rows]
    end = np.array(ends)[rows]
    tags = np.select(
        [(token_start < start) | (token_start >= end), token_start == start],
        [OUTSIDE, BEGIN],
        INSIDE,
    )
    return SecretScanner(
        crf.train(
            token_features(texts, words),
            tags,
            words.offsets,
            (1 << FEATURE_BITS, 3),
            steps,
        )
    )


def pattern_spans(text: str, kinds: list[str]) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind in kinds
        for match in PATTERNS[kind].expression.finditer(text)
        if len(match[PATTERNS[kind].group]) >= PATTERNS[kind].least
    ]


def token_features(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    """Return hashed features with one row per feature type and one column per token. None crosses a text boundary."""
    counts = np.diff(words.offsets)
    lengths = words.ends - words.starts
    first_idx = words.offsets[:-1][counts > 0]
    last_idx = words.offsets[1:][counts > 0] - 1

    def lag(values: np.ndarray, default: np.ndarray | int = 0) -> np.ndarray:
        values = np.roll(values, 1)
        values[first_idx] = default
        return values

    def lead(values: np.ndarray, default: np.ndarray | int = 0) -> np.ndarray:
        values = np.roll(values, -1)
        values[last_idx] = default
        return values

    char_classes = np.bitwise_or.reduceat(
        texts.translated(CHAR_CLASSES), words.starts
    ).astype(np.int64)
    case_classes = texts.translated(CASE_CLASSES)
    transitions = np.flatnonzero(case_classes[1:] != case_classes[:-1])
    transition_tokens = np.searchsorted(words.starts, transitions, side="right")
    within_token = transitions + 1 < np.append(0, words.ends)[transition_tokens]
    transition_counts = np.minimum(
        np.bincount(transition_tokens[within_token] - 1, minlength=len(lengths)), 8
    )
    shape = char_classes << 8 | LENGTH_BUCKETS[np.minimum(lengths, 32)]

    word = texts.heads(words.starts, lengths) | np.uint64(0x2020202020202020)
    sep_lengths = np.minimum(
        words.starts - lag(words.ends, texts.offsets[:-1][counts > 0]), 4
    )
    left_sep = texts.heads(words.starts - sep_lengths, sep_lengths)
    right_sep = texts.heads(
        words.ends,
        np.minimum(lead(words.starts, texts.offsets[1:][counts > 0]) - words.ends, 1),
    )
    punct_counts = np.diff(
        np.searchsorted(
            np.flatnonzero(texts.translated(CODE_PUNCTUATION).view(bool)), texts.offsets
        )
    )
    punct_density_bucket = np.searchsorted(
        [0.005, 0.03], punct_counts / np.maximum(np.diff(texts.offsets), 1)
    )

    previous_word = lag(word)
    previous_shape = lag(shape)
    raw_features = [
        shape,
        char_classes << 8 | transition_counts,
        word,
        word & np.uint64(0xFFFFFF),
        left_sep,
        right_sep << np.uint64(8) | char_classes.view(np.uint64),
        previous_word,
        previous_word + (left_sep == ord(" ")),
        lag(previous_word),
        lead(word),
        left_sep.view(np.int64) << 16 | previous_shape,
        right_sep.view(np.int64) << 16 | lead(shape),
        np.repeat(punct_density_bucket, counts),
    ]
    features = np.empty((len(raw_features), len(lengths)), np.uint64)
    for salt, (values, row) in enumerate(zip(raw_features, features), 1):
        np.add(
            values.view(np.uint64),
            np.uint64(salt * 0xD1342543DE82EF95 % 2**64),
            out=row,
        )
        row *= np.uint64(0x9E3779B97F4A7C15)
        row >>= np.uint64(64 - FEATURE_BITS)
    return features.view(np.int64)


def _merge_spans(
    matches: list[tuple[str, int, int]], tagged: list[tuple[str, int, int]]
) -> list[tuple[str, int, int]]:
    merged, max_match_end = [], 0
    for kind, start, end in sorted(
        matches + tagged, key=lambda span: (span[1], SPAN_KINDS.index(span[0]))
    ):
        if kind != TAGGED_KIND:
            max_match_end = max(max_match_end, end)
        if kind != TAGGED_KIND or end > max_match_end:
            merged.append((kind, start, end))
    return merged
