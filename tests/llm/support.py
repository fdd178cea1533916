"""Small test corpora and pure-Python reference implementations for checking the operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.support import collect_rows, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "words",
    "spans",
    "start",
    "end",
    "count",
    "id",
    "item",
    "kind",
    "key",
    "size",
    "bucket",
    "slot",
    "shard",
    "kept",
    "n_words",
    "n_tokens",
    "epoch",
    "draw",
    "ids",
    "component_id",
    "fingerprint",
    "position",
    "quota",
    "N_LINKS",
    "a.b",
)


def documents(texts: Iterable[str | None], lang: str | None = "en") -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(
        DOCUMENTS_SCHEMA,
        [
            (i, text, lang, "web", text and len(text) or 0)
            for i, text in enumerate(texts)
        ],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    unorderable_column = create_map(lit("a"), lit(1)).alias("row")
    return df.select(
        "*",
        unorderable_column,
        *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS),
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [
        value
        for _, value in sorted(
            collect_rows(df, "doc_id", column), key=lambda row: row[0]
        )
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a near-duplicate with words randomly replaced, deleted or inserted."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2), 3)
    return words


def compute_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return each node's degree and the smallest node id in its connected component, using union-find."""
    degrees = [0] * num_nodes
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return [(degrees[node], find_root(node)) for node in range(num_nodes)]
