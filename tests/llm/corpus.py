"""Helpers for building small test corpora. All texts, names and addresses are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id row size key cell ticket text_hash score slot _lane a.b".split()
)


def create_df(spark, rows, schema_ddl=DOCUMENT_SCHEMA):
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df):
    extra_columns = (
        f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def table_rows(corpus_dir, name, *columns):
    table = pq.read_table(f"{corpus_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def random_words(
    rng: random.Random, count: int, letters: str = "abcdefghij"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(count)]


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
