"""Helpers for building small test corpora. All text is synthetic."""

import functools
import random
import string
from collections.abc import Callable, Hashable, Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm.jobs import END_ID, TOKENIZER
from tillwise.llm.tokens import tokenizer_file

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc_key",
    "text_hash",
    "count",
    "first",
    "lines",
    "spans",
    "node",
    "label",
    "shard",
    "a.b",
)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], key: str = "doc_id", partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (ID, text) rows, adding ``CONFLICTING_COLUMNS`` to expose name collisions."""
    schema = pa.schema({key: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
    )


def assert_extra_columns_kept(rows: Sequence) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def query_corpus(input_dir: str, table_name: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against a Parquet table in ``input_dir`` and return the rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{input_dir}/{table_name}.parquet'"
        )
        return connection.sql(sql).fetchall()


def words(seed: Hashable, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(6, 9)))
        for _ in range(num_words)
    ]


def generate_text(seed: Hashable, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def substitute_words(text: str, *positions: int) -> str:
    return " ".join(
        f"changed{pos}" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a null ID, a duplicate row and an ID collision."""
    texts = [
        None,
        "",
        " \n\t",
        "one",
        generate_text("long", 60_000),
        "Ünïcode 漢字 😀\x00 <|endoftext|> it's 42",
        generate_text("twice", 70),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text("same id", 70)),
        (None, generate_text("no id", 70)),
    ]


def token_ids(text: str | None, tokenizer: str = TOKENIZER) -> list[int]:
    return [
        *_load_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


def brute_force_components(items: Sequence, are_linked: Callable) -> list[int]:
    """Label each item with the smallest index in its connected component, using all-pairs comparison."""
    labels = list(range(len(items)))
    for j in range(len(items)):
        for i in range(j):
            if labels[i] != labels[j] and are_linked(items[i], items[j]):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels


@functools.cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))
