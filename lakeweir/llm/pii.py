"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level tagger also receives each full text and adds what the
patterns miss: obfuscated addresses, national phone numbers, or adjacent numbers that a pattern merges into one match.
It decodes every segment containing a digit or a variant of the at sign, since no span without one passes validation.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.corpus import select_id_and_text, apply_text_udf, unique_column_name
from lakeweir.llm.pii_patterns import (
    CLUES,
    KINDS,
    Span,
    sort_spans,
    is_valid,
    pattern_spans,
)
from lakeweir.llm.pii_training import PII_SPANS_ARROW_TYPE, PII_SPANS_TYPE
from lakeweir.llm.tagger import Tagger
from lakeweir.llm.texts import strings


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id``, regex matches (``pattern_spans``) and combined regex and tagger ``spans``.

    Offsets are in code points, and spans are sorted by start, then kind. A tagger span is included if it passes
    validation for its kind, does not split a word or number, and does not overlap a regex span.

    Null texts are treated as empty, and texts are never truncated. Detection depends only on the text; null or
    duplicate ids and other columns have no effect. Empty input returns no rows.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_spans(strings(texts), tagger),
            pa.struct(
                {"pattern_spans": PII_SPANS_ARROW_TYPE, "spans": PII_SPANS_ARROW_TYPE}
            ),
        )

    detections = apply_text_udf(
        detect_batch, f"pattern_spans {PII_SPANS_TYPE}, spans {PII_SPANS_TYPE}"
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", detections.alias("found"))
        .select("doc_id", "found.*")
    )


def redact_pii(
    docs: DataFrame, tagger: Tagger, length_column: str | None = None
) -> DataFrame:
    """Replace each span detected by ``find_pii`` with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans use the first span's placeholder. If given, ``length_column`` is updated to the character count
    of each redacted text. Rows with no spans, including those with null text, are unchanged.
    """

    def redact_batch(column: pa.Array) -> pa.Array:
        texts = strings(column)
        detections = zip(texts, _detect_spans(texts, tagger))
        return pa.array(
            [
                _redact_spans(text, spans) if spans else None
                for text, (_, spans) in detections
            ],
            pa.string(),
        )

    redacted_col = unique_column_name(docs, "redacted")
    updates = {"text": F.coalesce(redacted_col, "text")}
    if length_column:
        updates[length_column] = F.coalesce(F.length(redacted_col), length_column)
    return (
        docs.withColumn(redacted_col, apply_text_udf(redact_batch, "string"))
        .withColumns(updates)
        .drop(redacted_col)
    )


def _detect_spans(
    texts: list[str], tagger: Tagger
) -> list[tuple[list[Span], list[Span]]]:
    tagger_spans: list[list[Span]] = [[] for _ in texts]
    for row, kind, start, end in tagger.spans(texts, CLUES):
        tagger_spans[row].append(Span(KINDS[kind], start, end))
    results = []
    for text, candidates in zip(texts, tagger_spans):
        regex_spans, covered = pattern_spans(text), bytearray(len(text))
        for _, start, end in regex_spans:
            covered[start:end] = b"\1" * (end - start)
        added = [
            span
            for span in candidates
            if not any(covered[span.start : span.end]) and _is_valid_span(text, span)
        ]
        results.append((regex_spans, sort_spans(regex_spans + added)))
    return results


def _is_valid_span(text: str, span: Span) -> bool:
    adjacent_chars = (
        text[max(0, span.start - 1) : span.start] + text[span.end : span.end + 1]
    )
    splits_token = any(char.isascii() and char.isalnum() for char in adjacent_chars)
    return not splits_token and is_valid(span.kind, text[span.start : span.end])


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for kind, start, end in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
