"""Synthetic documents and pure-Python reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from erario.session import create_small_dataframe

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro sü ta ve wi xo zu".split()
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Possible input column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key _key __key stays _stays node tile band bucket digest signature score label counts _counts _Features _scan "
    "_toxicity _pseudonymised ids piece start item id bin load row group size order tie end position _slice _row "
    "document kept n_words"
).split() + ["with.dot"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded random multiline text in which word sequences rarely repeat."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip().capitalize()


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"changed{seed}x{index}"
    return " ".join(words)


LONG_TEXT = generate_text(0, 60_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\x0b\x0c "),
    (4, "word"),
    (5, LONG_TEXT),
    (6, "x" * 150_000),
    (7, "nul\x00inside 🙂🙂 中文字符 ñandú nbsp  İstanbul <|endoftext|>"),
    (8, generate_text(8, 80)),
    (8, generate_text(8, 80)),
    (8, generate_text(9, 80)),
    (None, generate_text(10, 80)),
    (None, None),
    (-(2**63), generate_text(11, 80)),
    (2**63 - 1, generate_text(11, 80)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, list(rows), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows))


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = WORD_PATTERN.findall((text or "").lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def jaccard(left: frozenset, right: frozenset) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def cluster_by_brute_force(rows: Sequence[tuple], threshold: float = 0.8) -> Counter:
    """Cluster documents by all-pairs Jaccard similarity and return a multiset of (doc_id, class_id, n_links)."""
    shingle_sets = [shingles(text) for _, text in rows]
    adjacency = defaultdict(set)
    for a, b in combinations(range(len(rows)), 2):
        sizes = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            sizes[0] / sizes[1] >= threshold
            and jaccard(shingle_sets[a], shingle_sets[b]) >= threshold
        ):
            adjacency[a].add(b)
            adjacency[b].add(a)
    expected = Counter()
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = {index}, {index}
        while (
            frontier := set().union(*(adjacency[node] for node in frontier)) - visited
        ):
            visited |= frontier
        component_doc_ids = [
            rows[node][0] for node in visited if rows[node][0] is not None
        ]
        expected[
            doc_id, min(component_doc_ids, default=None), len(adjacency[index])
        ] += 1
    return expected


def assert_gapless_sequences(segments: Iterable[Row], capacity: int) -> int:
    """Assert that sequences are packed from offset 0 with no gap, overlap or overflow, and return their count."""
    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_without_shuffle(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(df))
