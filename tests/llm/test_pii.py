"""Tests for PII detection: patterns against reference regexes, and the tagger on held-out texts.

All addresses and numbers are synthetic.
"""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeweir.llm import pii
from lakeweir.llm.pii import find_pii, redact_pii
from lakeweir.llm.pii_patterns import (
    CLUES,
    KINDS,
    is_valid,
    find_pattern_matches,
    pattern_spans,
)
from lakeweir.llm.pii_training import PII_SPANS_TYPE, train_pii_tagger
from lakeweir.llm.tagger import WINDOW, Tagger, find_splice_points
from lakeweir.sources.tables import read_table
from tests.llm import plain

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark, sample_root):
    return train_pii_tagger(
        read_table(spark, sample_root / "sf0.1", "documents").filter("doc_id >= 1500")
    )


@pytest.fixture
def decoded(monkeypatch):
    """Record the number of windows in each batch passed to ``Tagger.decode`` in this process."""
    batch_sizes, original_decode = [], Tagger.decode

    def spy_decode(model, symbols):
        batch_sizes.append(symbols.shape[1])
        return original_decode(model, symbols)

    monkeypatch.setattr(Tagger, "decode", spy_decode)
    return batch_sizes


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "1",
                "25.",
                ".3",
                "a",
                "@",
                "b.c",
                "@d.e",
                ".",
                " ",
                "-",
                "+",
                "+4",
                "(",
                "é",
                "_",
            ]
        )
    )
)
def test_linear_time_patterns_match_reference_regexes(parts):
    text = "".join(parts)
    expected = [
        (kind, *match.span())
        for kind in KINDS
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    ]
    assert list(find_pattern_matches(text)) == expected


def test_match_failing_validation_is_dropped_entirely():
    text = "1.2.3.256.4; 4111111111111112; +1 234 5678; 0255.0.0.1; 4111-1111-1111-1111; +49 30 123456"
    matches = [text[start:end] for _, start, end in pattern_spans(text)]
    assert matches == ["0255.0.0.1", "4111-1111-1111-1111", "+49 30 123456"]
    assert pattern_spans("9" * 200_000 + ".1.1.1 " + "a" * 200_000 + "@") == []


def test_gradients_match_finite_differences():
    model = Tagger.untrained(2, hidden=3, embedded=2, dtype=np.float64)
    rng = np.random.default_rng(1)
    symbols = rng.integers(4, size=(6, 2))
    tags = np.array([[0, 1, 2, 0, 3, 4], [3, 4, 4, 1, 0, 0]]).T
    for parameter, gradient in zip(
        model.parameters, model.loss_and_gradients(symbols, tags)[1]
    ):
        delta = 1e-6 * rng.normal(size=parameter.shape)
        parameter += delta
        loss_plus = model.loss_and_gradients(symbols, tags)[0]
        parameter -= 2 * delta
        loss_minus = model.loss_and_gradients(symbols, tags)[0]
        parameter += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_decode_returns_most_likely_tag_sequence():
    model = Tagger.untrained(1, dtype=np.float64)
    model.emissions[:] *= 25
    windows = np.random.default_rng(2).integers(128, size=(40, 4, 1))
    paths = np.array([*product(range(3), repeat=4)])
    best = [
        min(paths, key=lambda path: model.loss_and_gradients(window, path[:, None])[0])
        for window in windows
    ]
    assert 5 < sum(map(any, best)) < 35
    assert model.decode(windows[:, :, 0].T).T.tolist() == np.array(best).tolist()


def test_windows_are_spliced_where_tags_match():
    suffixes = np.array([[0] * 6, [0, 0, 1, 2, 2, 2], [2] * 6])
    prefixes = np.array([[0] * 6, [0] * 6, [4] * 6])
    assert find_splice_points(suffixes, prefixes).tolist() == [3, 1, 3]


def test_detects_spans_across_window_boundaries(tagger):
    texts = [
        ("and the rest of it " * 50)[-offset:] + "+1 (202) 555-0143 and so on"
        for offset in range(1, 2 * WINDOW)
    ]
    assert list(tagger.spans(texts)) == [
        (row, KINDS.index("phone"), row + 1, row + 18) for row in range(len(texts))
    ]


def test_decodes_only_candidate_pii_windows(tagger, decoded):
    filler = "and (as ever) the rest of it " * 2000
    assert (
        pii._detect_spans([filler, ""], tagger) == [([], []), ([], [])] and not decoded
    )
    ((_, spans),) = pii._detect_spans(
        [f"{filler}call on (202) 555-0143 or {filler}"], tagger
    )
    assert spans == [("phone", len(filler) + 8, len(filler) + 22)] and sum(decoded) <= 2


def test_valid_pii_values_pass_prefilter():
    at_signs = [
        "@",
        "＠",
        *map("".join, product(["", *"([{< "], ["at", "AT", "ät"], ["", *")]}> "])),
    ]
    numbers = [
        template.replace("0", digit)
        for template in ("0.0.0.0", "0" * 10, "0" * 16)
        for digit in "01٣３o"
    ]
    values = [*[f"kim{at_sign}example(dot)com" for at_sign in at_signs], *numbers]
    valid = [
        (kind, re.sub("[0-9]", "0", text.lower()))
        for kind in KINDS
        for text in values
        if is_valid(kind, text)
    ]
    assert {kind for kind, _ in valid} == set(KINDS)
    assert all(any(clue in value for clue in CLUES) for _, value in valid)


@pytest.mark.parametrize("persistence", [1.0, 1.8, 2.2])
def test_prefiltered_spans_match_full_decode(persistence):
    model = Tagger.untrained(2, dtype=np.float64)
    rng = np.random.default_rng(3)
    model.emissions[:] *= 12
    model.transitions[[2, 4], [2, 4]] = persistence
    parts = [*"abcdefghijklmnopqrsuvwxyz .,-([é"] * 100 + ["7", "@", "(AT]"]
    texts = [
        "".join(rng.choice(parts, size))
        for size in [0, 1, WINDOW, *rng.integers(4000, size=150), 0]
    ]
    all_spans = set(model.spans(texts))
    expected = {
        span
        for span in all_spans
        if re.search(r"7|@|\(AT]", texts[span[0]][span[2] : span[3]])
    }
    assert len(expected) > 10 and expected <= set(model.spans(texts, CLUES)) < all_spans


def test_multi_window_span_expands_from_one_prefilter_hit_in_few_passes(decoded):
    model = Tagger.untrained(1)
    text = "@".join(["a" * 100 * WINDOW] * 2)
    model.transitions[2, 2] = 5
    assert list(model.spans([text], CLUES)) == [(0, 0, 0, len(text))]
    assert len(decoded) < 10


def test_prefilter_preserves_results_for_null_empty_and_duplicate_rows(
    spark, tagger, monkeypatch
):
    values = [
        "kim.lee(at)mail.example.com",
        "kim.lee @ mail.example.com",
        "(202) 555-0143",
        "10.20.30.40",
    ]
    offsets = range(WINDOW - 80, WINDOW + 10)
    texts = [
        f"{('and the rest of it ' * 50)[-offset:]}{value} and so on"
        for value in values
        for offset in offsets
    ]
    rows = [
        (None, None),
        (1, ""),
        (1, "(a"),
        (1, "t)"),
        (None, "7"),
        *enumerate(texts),
        *enumerate(texts),
    ]
    actual = find_pii(plain.make_corpus(spark, rows), tagger).collect()
    monkeypatch.setattr(pii, "CLUES", ())
    expected = pii._detect_spans([text or "" for _, text in rows], tagger)
    assert sum(spans != regex_spans for regex_spans, spans in expected) > len(texts)
    assert [tuple(row) for row in actual] == [
        (doc_id, *spans) for (doc_id, _), spans in zip(rows, expected)
    ]


def test_tagger_recalls_held_out_spans_with_no_false_positives_on_clean_texts(
    spark, sample_root, tagger
):
    rows = [
        row for row in plain.load_sample_texts(sample_root / "sf0.1") if row[0] < 1500
    ]
    texts = [text for _, text in rows]
    regex_spans = enumerate(map(pattern_spans, texts))
    expected = {
        (row, KINDS.index(kind), start, end)
        for row, spans in regex_spans
        for kind, start, end in spans
    }
    assert len(expected) > 50 and len(
        expected & set(tagger.spans(texts))
    ) >= 0.95 * len(expected)
    clean_rows = [row for row in rows if not re.search(r"@|[0-9]{2}", row[1])]
    assert (
        find_pii(plain.make_corpus(spark, clean_rows), tagger)
        .filter("size(spans) > 0")
        .count()
        == 0
    )


def test_redacts_pii_missed_by_patterns_and_handles_edge_cases(spark, tagger):
    long_text = "the rest of it " * 80_000
    cases = [
        ("é🙂 write to kim.12@mail3.example.com today", "é🙂 write to [EMAIL] today"),
        ("write to kim.12(at)mail3.example.com today", "write to [EMAIL] today"),
        ("call on (202) 555-0143 or at the desk", "call on [PHONE] or at the desk"),
        (
            "both the +1 (202) 555-0143 4111111111111111 are his",
            "both the [PHONE] [CARD] are his",
        ),
        (f"{long_text}10.20.30.40", f"{long_text}[IP]"),
        *[
            (text, text)
            for text in (
                None,
                "",
                "order 4111111111111112 of 2025-10-26 10:30 is in",
                None,
            )
        ],
    ]
    docs = plain.make_corpus(
        spark,
        [(None, text, -1) for text, _ in cases],
        "doc_id long, text string, n_chars long",
    )
    redacted_df = redact_pii(
        docs.withColumnRenamed("key", "redacted"), tagger, "n_chars"
    )
    assert redacted_df.dtypes == docs.withColumnRenamed("key", "redacted").dtypes
    expected = [
        (after, -1 if after == before else len(after)) for before, after in cases
    ]
    assert [
        tuple(row) for row in redacted_df.select("text", "n_chars").collect()
    ] == expected
    first, second = find_pii(docs, tagger).take(2)
    assert first.pattern_spans == first.spans == [("email", 12, 36)]
    assert (second.pattern_spans, second.spans) == ([], [("email", 9, 36)])


def test_tagger_trains_on_provided_labels(spark):
    rows = [
        ("ring 12/345/6789 now or then", [("phone", 5, 16)]),
        ("now or then", []),
        (None, None),
    ]
    model = train_pii_tagger(
        plain.make_corpus(spark, rows, f"text string, labels {PII_SPANS_TYPE}"),
        "labels",
        steps=150,
    )
    assert list(model.spans(["ring 98/765/4321 or now"])) == [
        (0, KINDS.index("phone"), 5, 16)
    ]


def test_tagger_trained_on_empty_input_adds_no_spans(spark):
    model = train_pii_tagger(plain.make_corpus(spark, []))
    assert find_pii(plain.make_corpus(spark, []), model).collect() == []
    assert find_pii(
        plain.make_corpus(spark, [(1, "a@b.c (202) 555-0143")]), model
    ).first().spans == [("email", 0, 5)]
