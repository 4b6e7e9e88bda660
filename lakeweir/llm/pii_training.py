"""Train the PII tagger from labelled spans, using regex-based weak labels for unlabelled data."""

import random
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.corpus import select_id_and_text
from lakeweir.llm.pii_patterns import (
    KINDS,
    Span,
    sort_spans,
    find_pattern_matches,
    pattern_spans,
)
from lakeweir.llm.tagger import Tagger, encode_texts
from lakeweir.llm.texts import chunk_batches, strings

PII_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
PII_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

_WINDOW, _BATCH = 80, 32
_CONTEXT_CHARS = 64
_HARD_NEGATIVE_CHARS = "0123456789@"
_UNCERTAIN_KIND = "unsure"

# A snippet split into consecutive (text, kind) segments. The kind is None for text outside any span.
_Parts = list[tuple[str, str | None]]


def train_pii_tagger(
    docs: DataFrame,
    spans_col: str | None = None,
    max_snippets: int = 500,
    steps: int = 300,
) -> Tagger:
    """Train a tagger on snippets containing labelled spans, non-PII numbers or plain text.

    ``spans_col`` names a label column: an array of structs with ``kind``, ``start`` and ``end``. If omitted, labels
    come from the regex patterns, and long numbers that fail validation are excluded as uncertain. Training uses at most
    ``max_snippets`` per category (four PII kinds and two negative categories), sampled by hash for reproducibility.
    Half of the spans are augmented with formats that no pattern covers. Null texts and labels are treated as empty. If
    the training data has no spans, the tagger never predicts any.
    """

    def extract_snippet_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            texts = strings(batch["text"])
            if spans_col:
                labels = [
                    sort_spans([Span(**span) for span in spans or []])
                    for spans in batch["spans"].to_pylist()
                ]
            else:
                labels = map(_label_with_patterns, texts)
            if examples := [
                snippet
                for text, spans in zip(texts, labels)
                for snippet in _extract_snippets(text, spans)
            ]:
                categories, snippets, snippet_spans = zip(*examples)
                yield pa.record_batch(
                    {
                        "sort": categories,
                        "text": snippets,
                        "spans": pa.array(snippet_spans, PII_SPANS_ARROW_TYPE),
                    }
                )

    input_df = (
        docs.select("text", F.col(spans_col).cast(PII_SPANS_TYPE).alias("spans"))
        if spans_col
        else select_id_and_text(docs)
    )
    snippets_df = input_df.mapInArrow(
        extract_snippet_batches, f"sort string, text string, spans {PII_SPANS_TYPE}"
    )
    # Keep the minimum-hash snippet in each bucket, so a task shuffles one row per bucket regardless of duplicates.
    buckets = snippets_df.groupBy(
        "sort", F.pmod(F.xxhash64("text"), F.lit(max_snippets))
    )
    min_hash_snippet = F.min(F.struct(F.xxhash64("text"), "text", "spans")).alias(
        "least"
    )
    sample = sorted(
        buckets.agg(min_hash_snippet)
        .select("sort", "least.text", "least.spans")
        .collect()
    )
    snippets_by_category: dict[str, list[_Parts]] = {}
    for row in sample:
        snippets_by_category.setdefault(row["sort"], []).append(
            _parts(row["text"], row["spans"])
        )
    tagger = Tagger.untrained(len(KINDS))
    if snippets_by_category.keys() & KINDS:
        tagger.fit(_generate_batches(snippets_by_category), steps)
    return tagger


def _label_with_patterns(text: str) -> list[Span]:
    valid_spans = pattern_spans(text)
    covered = {
        position for span in valid_spans for position in range(span.start, span.end)
    }
    uncertain_spans = [
        span
        for span in find_pattern_matches(text)
        if span.end - span.start >= 7 and span.start not in covered
    ]
    return valid_spans + [
        span._replace(kind=_UNCERTAIN_KIND) for span in uncertain_spans
    ]


def _extract_snippets(
    text: str, spans: list[Span]
) -> Iterator[tuple[str, str, list[Span]]]:
    """Yield a snippet around the first span of each kind.

    Texts with no spans yield negative examples around a hash-derived offset and the first digit or at sign.
    """
    centres = {
        span.kind: (span.start + span.end) // 2
        for span in reversed(spans)
        if span.kind in KINDS
    }
    if text and not spans:
        centres["plain"] = zlib.crc32(text[:_WINDOW].encode()) % len(text)
        if positions := set(map(text.find, _HARD_NEGATIVE_CHARS)) - {-1}:
            centres["number"] = min(positions)
    for category, centre in centres.items():
        start, end = max(0, centre - _CONTEXT_CHARS), min(
            len(text), centre + _CONTEXT_CHARS
        )
        overlapping = [span for span in spans if span.start < end and span.end > start]
        if all(
            span.kind in KINDS and start <= span.start and span.end <= end
            for span in overlapping
        ):
            yield category, text[start:end], [
                Span(kind, lo - start, hi - start) for kind, lo, hi in overlapping
            ]


def _parts(text: str, spans: list[Span]) -> _Parts:
    parts, offset = [], 0
    for kind, start, end in spans:
        if offset <= start < end:
            parts += [(text[offset:start], None), (text[start:end], kind)]
            offset = end
    return [*parts, (text[offset:], None)]


def _generate_batches(
    snippets_by_category: dict[str, list[_Parts]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    windows = _sample_windows(snippets_by_category, random.Random(0))
    while True:
        texts, tags = zip(*islice(windows, _BATCH))
        yield encode_texts(texts)[0].reshape(_BATCH, _WINDOW).T, np.array(tags).T


def _sample_windows(
    snippets_by_category: dict[str, list[_Parts]], rng: random.Random
) -> Iterator[tuple[str, list[int]]]:
    """Yield random crops from all categories indefinitely, reformatting some spans and inserting adjacent ones."""
    snippet_groups = list(snippets_by_category.values())
    pii_parts = [
        part
        for snippets in snippet_groups
        for parts in snippets
        for part in parts
        if part[1]
    ]
    while True:
        text, tags = "", []
        for part in rng.choice(rng.choice(snippet_groups)):
            adjacent_parts = (
                [(" ", None), rng.choice(pii_parts)]
                if part[1] and rng.random() < 0.2
                else []
            )
            for value, kind in [part, *adjacent_parts]:
                if kind and rng.random() < 0.15:
                    value, kind = _random_non_pii_number(rng), None
                elif kind and rng.random() < 0.5:
                    value = rng.choice(_format_variants(kind, value)) or value
                begin_tag = 2 * KINDS.index(kind) + 1 if kind else 0
                text += value
                tags += (
                    [begin_tag] + [begin_tag + 1] * (len(value) - 1)
                    if kind
                    else [0] * len(value)
                )
        start = rng.randrange(max(1, len(text) - _WINDOW + 8))
        yield text[start : start + _WINDOW].ljust(_WINDOW), (
            tags[start:] + [0] * _WINDOW
        )[:_WINDOW]


def _format_variants(kind: str, value: str) -> list[str]:
    """Return alternative formats of a PII value for data augmentation."""
    if kind == "email":
        separators = [
            (" @ ", "."),
            (" [at] ", "."),
            ("(at)", "."),
            (" [at] ", " [dot] "),
            ("(at)", "(dot)"),
        ]
        return [value.replace(".", dot).replace("@", at) for at, dot in separators]
    if kind == "ip":
        return [value.replace(".", dot) for dot in ("[.]", "(.)")]
    digits = "".join(filter(str.isdigit, value))
    if kind == "card":
        return [
            sep.join(digits[start : start + 4] for start in range(0, len(digits), 4))
            for sep in " -./"
        ]
    templates = ["({}) {}-{}", "{}-{}-{}", "{}.{}.{}"]
    return [
        template.format(digits[-10:-7], digits[-7:-4], digits[-4:])
        for template in templates
    ]


def _random_non_pii_number(rng: random.Random) -> str:
    """Return a dummy date, time, amount or range. Zeros suffice because the tagger encodes all digits identically."""
    formats = [
        "0000-00-00",
        "0000-00-00 00:00",
        "00.00.0000",
        "00/00/0000",
        "000,000,000",
        "000.000.000",
        "0000-0000",
    ]
    return rng.choice([*formats, "0" * rng.randrange(1, 12)])
