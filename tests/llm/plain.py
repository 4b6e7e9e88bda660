"""Brute-force reference implementations of the corpus operators, and small test corpora. All texts are synthetic."""

import random
import re
from fractions import Fraction
from itertools import combinations, groupby

import pyarrow.parquet as pq

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Column names that the operators also use internally.
COLLIDING_COLUMNS = [
    "key",
    "size",
    "spans",
    "kept",
    "count",
    "weight",
    "low",
    "checksum",
    "listed_id",
    "row",
    "copies",
    "grade",
]


def make_corpus(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with up to three partitions and extra columns that expose name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.selectExpr(
        "*",
        *[f"'extra' AS {name}" for name in COLLIDING_COLUMNS if name not in df.columns],
    )


def load_sample_texts(folder):
    table = pq.read_table(folder / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def random_words(rng, count, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_overlapping_documents(seed, count=60):
    """Generate documents by concatenating slices of a few shared passages, then append edge-case rows."""
    rng = random.Random(seed)
    passages = [random_words(rng, 40, vocabulary=6) for _ in range(4)] + [
        ["é", "日本語", "Ünï", "🙂"] * 8,
        ["a"] * 30,
    ]
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(1, 4)):
            start = rng.randrange(20)
            words += rng.choice(passages)[
                start : start + rng.randrange(25)
            ] + random_words(rng, rng.randrange(3))
        texts.append(
            "".join(
                word + rng.choice([" ", " ", " ", " ", "\n", " \t"]) for word in words
            )
        )
    longest = max(texts, key=len)
    rows = list(zip(rng.sample(range(-20, 200), count), texts))
    edge_cases = [
        (300, None),
        (301, ""),
        (302, " \n"),
        (303, " \n"),
        (None, longest),
        (None, None),
        (304, "\x00" * 70),
    ]
    return (
        rows
        + edge_cases
        + [
            (305, longest),
            (305, longest),
            (305, texts[0] + "tail"),
            (2**62, longest),
            (306, "\x00" * 60),
        ]
    )


def flag_repeats(sequences, length):
    """Yield each ``(doc_id, tokens)`` with a flag per token: whether it is in a window seen in an earlier document."""
    first_doc_ids = {}
    for doc_id, tokens in sorted(
        (row for row in sequences if row[0] is not None), key=lambda row: row[0]
    ):
        for start in range(len(tokens) - length + 1):
            first_doc_ids.setdefault(tokens[start : start + length], doc_id)
    for doc_id, tokens in sequences:
        flags = [False] * len(tokens)
        for start in range(len(tokens) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[tokens[start : start + length]] < doc_id
            ):
                flags[start : start + length] = [True] * length
        yield doc_id, tokens, flags


def flags_to_spans(flags):
    spans, start = [], 0
    for flag, run in groupby(flags):
        end = start + len(list(run))
        spans += [{"start": start, "end": end}] * flag
        start = end
    return spans


def shingle_set(text, width):
    words = WORD.findall((text or "").translate(LOWER))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        }
        if words
        else set()
    )


def connected_components(ids, edges):
    parent = {node: node for node in ids}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find(src), find(dst)))
        parent[max_root] = min_root
    return {node: find(node) for node in ids}


def find_jaccard_pairs(rows, width, threshold):
    """Yield ``(larger_id, smaller_id, similarity)`` for each pair whose Jaccard similarity meets the threshold."""
    shingle_sets = [
        (doc_id, shingle_set(text, width))
        for doc_id, text in rows
        if doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (overlap := len(left & right)) and overlap >= Fraction(str(threshold)) * (
            len(left) + len(right) - overlap
        ):
            yield max(left_id, right_id), min(left_id, right_id), overlap / len(
                left | right
            )


def find_jaccard_groups(rows, width, threshold):
    edges = [pair[:2] for pair in find_jaccard_pairs(rows, width, threshold)]
    components = connected_components({doc_id for doc_id, _ in rows}, edges)
    return [
        (doc_id, len(shingle_set(text, width)), components[doc_id])
        for doc_id, text in rows
    ]
