"""Small test corpora. All texts, including the toxic examples, are synthetic."""

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "salt",
    "first",
    "count",
    "size",
    "score",
    "ids",
    "start",
    "copies",
    "kept",
    "a.b",
)

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vé", "zor", "pli", "an")
_UPPER_TO_LOWER = {
    codepoint: codepoint + 32 for codepoint in range(ord("A"), ord("Z") + 1)
}


def random_text(seed: int, n_words: int) -> str:
    """Generate a sequence of synthetic words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(_UPPER_TO_LOWER if lower else {})
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        dict(
            zip(("doc_id", "text", "source"), row),
            n_chars=row[1] and len(row[1]) or None,
        )
        for row in rows
    ]
    return create_df(spark, records, StructType.fromDDL(DOCUMENTS_SCHEMA)).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components


def load_vocabulary(name: str) -> tuple[str, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def sql_rows(data_dir: Path, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return sorted(connection.sql(sql).fetchall())


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
