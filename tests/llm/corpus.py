"""Helpers for building small test corpora. All texts are synthetic, including the edge cases."""

import re
from hashlib import sha256
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.scaling.frames import create_small_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
}

# Names that the operators use for their own columns.
CLASHING_COLUMNS = (
    "of node root spans score kept n_words n_tokens text_hash listed hit_id host path verdict rule "
    "digest count positive group layout turns paths fingerprint"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE École \U0001f34e x   İ ǅ \x00 ﻿",
    "a\n\na\n \n \na",
    "w " * 3000,
    "x" * 50_000,
]


def prose(seed, words=60):
    """Generate sentences of random words, with no word sequences shared between seeds."""
    rng = Random(seed)
    tokens = [
        "".join(rng.choices("bcdfgkvwxz", k=rng.randint(3, 8))) for _ in range(words)
    ]
    sentences = (
        " ".join(tokens[start : start + 9]).capitalize() for start in range(0, words, 9)
    )
    return ". ".join(sentences) + "."


def with_clashing_columns(df):
    """Add columns with conflicting names, which operators must tolerate and ignore."""
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def table(spark, name, rows):
    """Create a corpus DataFrame from `rows`, with up to three partitions and clashing columns."""
    return with_clashing_columns(
        create_small_df(spark, rows, TABLE_SCHEMAS[name]).coalesce(3)
    )


def documents(spark, texts):
    """Create a documents DataFrame from `texts`, with IDs starting at 0."""
    return table(spark, "documents", list(enumerate(texts)))


def write_corpus(output_dir, **tables):
    """Write each table's rows to a Parquet file and return the output directory."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(arrow_table, Path(output_dir) / f"{name}.parquet")
    return str(output_dir)


def read_stored_rows(data_dir, name):
    """Read a Parquet table as tuples, selecting the columns in `TABLE_SCHEMAS`."""
    column_names = [column.split()[0] for column in TABLE_SCHEMAS[name].split(", ")]
    arrow_table = pq.read_table(
        Path(data_dir) / f"{name}.parquet", columns=column_names
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def run_corpus_sql(data_dir, query):
    """Run a DuckDB query against the corpus tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return pa.table(connection.sql(query))


def collect_sorted_by_id(df):
    return df.orderBy("doc_id").collect()


def blank_split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def digest(text):
    return sha256(text.encode()).hexdigest()
