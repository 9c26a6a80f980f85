"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import string

from pyspark.sql import DataFrame

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "version",
    "findings",
    "findings_key",
    "lines",
    "language",
    "contamination",
    "digest",
    "kept",
    "features",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def documents(spark, rows) -> DataFrame:
    """Create a multi-partition DataFrame with conflicting columns from texts (IDs start at 0) or (ID, text) pairs."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(pairs, 3), "doc_id long, text string"
    )
    return docs.selectExpr(
        "*",
        "bigint(length(text)) AS n_chars",
        *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS),
    )


def collect_by_id(result: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in result.toArrow().to_pylist()}


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    for row in result.collect():
        assert all(row[name] == name for name in CONFLICTING_COLUMNS)
        assert row.n_chars == (None if row.text is None else len(row.text))


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_repeated_windows(sequences: dict, window_size: int) -> tuple[dict, dict]:
    """Return the positions covered by repeated windows per ID, both including and excluding first occurrences."""
    occurrences_by_window = {}
    for key, items in sorted(sequences.items()):
        for start in range(len(items) - window_size + 1):
            occurrences_by_window.setdefault(
                tuple(items[start : start + window_size]), []
            ).append((key, start))
    repeated, repeated_after_first = (
        {key: set() for key in sequences} for _ in range(2)
    )
    for occurrences in occurrences_by_window.values():
        for index, (key, start) in enumerate(
            occurrences if len(occurrences) > 1 else []
        ):
            repeated[key].update(range(start, start + window_size))
            repeated_after_first[key].update(
                range(start, start + window_size) if index else ()
            )
    return repeated, repeated_after_first
