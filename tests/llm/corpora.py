"""Small test corpora and helpers. All texts defined here are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.sources.readers import create_literal_df

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "id digest row node root bucket serial ids length start piece shard slot score kept match edit "
    "first windows row_number failure_bits measured page shared _range _salt odd.name"
).split()


def random_sentence(seed: int, num_words: int) -> str:
    """Generate a sentence of random words. Sentences with different seeds share no phrases."""
    rng = random.Random(seed)
    letters = "abcdefghkmnoprstuvwé"
    words = [
        "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(num_words)
    ]
    return " ".join(words) + "."


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at ``positions`` prefixed with ``x``."""
    return " ".join(
        f"x{word}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ÉCOLE École 🙂\u00a0no\u2003break\x00nul <|endoftext|> it's  I'LL \n\n end "),
    (6, "\n".join(random_sentence(seed, 400) for seed in range(1000, 1300))),
    (7, random_sentence(7, 80)),
    (7, random_sentence(7, 80)),
    (8, random_sentence(8, 80)),
    (8, random_sentence(9, 80)),
    (None, random_sentence(10, 80)),
    (None, None),
    (-5, "w" * 5000),
]


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal names."""
    extra_columns = [F.lit("extra").alias(name) for name in INTERNAL_COLUMN_NAMES]
    return (
        create_literal_df(spark, rows, schema).coalesce(3).select("*", *extra_columns)
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return table(spark, rows, "doc_id long, text string")


def given(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a Parquet table in ``data_dir`` as row tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def reference_connected_components(
    num_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    """Label each node in ``range(num_nodes)`` with the smallest node in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def reference_token_ids(
    text: str | None, vocabulary: str = "byte_bpe_50k.json"
) -> list[int]:
    """Encode ``text`` directly with the tokenizer and append the end-of-text token ID."""
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids + [0]


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
