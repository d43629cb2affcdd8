"""Helpers for building small test corpora with edge cases. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id key hash count row line words bytes start end score kept shard slot copy copies"
    " component_id n_lines spans label position order part"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "A",
    "a B",
    "a b",
    "Été İ ǅ 🍷\xa0葡萄\x00\x1c\x85 K",
]

Rows = list[tuple[int | None, str | None]]


def generate_text(rng: random.Random, length: int, vocabulary: int = 2000) -> str:
    """Generate ``length`` random words from a long-tailed distribution."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(length))


def make_rows_with_edge_cases(texts: list[str]) -> Rows:
    """Assign IDs to ``texts`` and add edge-case texts, boundary IDs, duplicates and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    boundary_rows = [(-(2**63), texts[2]), (2**63 - 1, texts[3])]
    return [
        *rows,
        *boundary_rows,
        rows[0],
        rows[0],
        (1, None),
        (1, " "),
        (None, texts[4]),
    ]


def deduplicate_documents(rows: Rows) -> dict[int, str]:
    """Map each non-null ID to its greatest text, sorted by ID. Null texts count as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build ``doc_id`` and ``text`` rows plus conflicting columns, in up to three partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def read_documents(source: str) -> dict[int, str]:
    table = pq.read_table(f"{source}/documents.parquet")
    return deduplicate_documents(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )


def collect_by_key(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.toArrow().to_pylist()
    values_by_key = {
        row[df.columns[0]]: tuple(row[name] for name in columns) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def components(nodes, is_linked) -> dict:
    """Map each node to the smallest node in its connected component, using brute-force BFS."""
    component_ids = {}
    for root in sorted(nodes):
        frontier = [] if root in component_ids else [root]
        while frontier:
            component_ids |= dict.fromkeys(frontier, root)
            unvisited = (node for node in nodes if node not in component_ids)
            frontier = [
                node
                for node in unvisited
                if any(is_linked(node, other) for other in frontier)
            ]
    return component_ids
