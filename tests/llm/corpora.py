"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = Sequence[tuple[int | None, str | None]]

# Column names that the operators use internally, added to inputs to test for collisions.
COLLIDING_COLUMNS = (
    *"block component count hash ids kept node rank row score size text_key words".split(),
    "a.b",
)


def words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def apply_random_edits(original: Sequence[str], seed: int, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions, and return the joined text."""
    rng, result = random.Random(seed), list(original)
    for word in words(10_000 + seed, num_edits):
        index = rng.randrange(len(result))
        result[index : index + 1] = rng.choice([[word], [], [word, result[index]]])
    return " ".join(result)


LONG_TEXT = "\n".join(random_text(seed, 400) for seed in range(1000, 1250))

EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, "a row that the table holds twice"),
    (5, "a row that the table holds twice"),
    (6, "an id with one text"),
    (6, "the same id with another wording"),
    (None, "a row without any id at all"),
    (None, None),
    (-7, "A  row without\tany id at all"),
    (2**62, "naïve İstanbul 北京 😀 x y\x00z ▁ <s> <|endoftext|>  \n\n"),
    (8, "12 34 ... !!!"),
    (9, LONG_TEXT),
    (10, LONG_TEXT + " and a last remark"),
    (11, "x" * 20_000),
]


def documents(spark: SparkSession, rows: Rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text``, followed by ``COLLIDING_COLUMNS``."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(
        partitions
    )
    return df.select("*", *(lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def to_sorted_rows(rows: DataFrame | Iterable[Sequence], *columns: str) -> list[tuple]:
    """Return rows as tuples in a deterministic order for comparison, preserving duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or ["*"]).collect()
    return sorted(map(tuple, rows), key=repr)


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each of the ``num_nodes`` nodes."""
    components = [{node} for node in range(num_nodes)]
    for left, right in combinations(range(num_nodes), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components
