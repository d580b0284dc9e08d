"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.operators.staging import create_small_dataframe

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "result",
    "variant",
    "node",
    "size",
    "count",
    "found",
    "digest",
    "_salt",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "One",
    "één twee 세 🙂",
    "a\0b \x1c c d",
    "x" * 70_000,
]


def words(count: int, seed: object) -> list[str]:
    """Generate random words that are very unlikely to overlap across seeds."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("bcdfghklmnpr", k=rng.randint(5, 11))) for _ in range(count)
    ]


def generate_text(n_words: int, seed: object) -> str:
    """Generate a string of `n_words` space-separated random words."""
    return " ".join(words(n_words, seed))


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    positions = random.Random(str(seed)).sample(range(len(tokens)), n_edits)
    for position, word in zip(positions, words(n_edits, ("edit", seed))):
        tokens[position] = word
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame plus `CONFLICTING_COLUMNS`, each set to its own name."""
    df = create_small_dataframe(spark, list(rows), "doc_id long, text string")
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Collect the rows and assert that `CONFLICTING_COLUMNS` passed through unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def make_string_array(texts: Sequence[str]) -> pa.Array:
    """Build an Arrow array as a slice of a larger batch, as the vectorized code receives it."""
    return pa.array(["before", *texts, "after"])[1:-1]


def brute_force_components(sets: Sequence[set], threshold_pct: int = 80) -> list[int]:
    """Label each set with the smallest index in its connected component, by all-pairs Jaccard."""
    neighbours = defaultdict(list)
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            neighbours[i].append(j)
            neighbours[j].append(i)
    labels = {}
    for root in range(len(sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return [labels[node] for node in range(len(sets))]
