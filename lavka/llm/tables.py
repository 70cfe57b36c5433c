"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lavka.runtime import stored as stored

# Rows of text handed to a Python worker at once. Texts of 20,000 words then need about 100 MB.
TEXTS_PER_BATCH = 500
# Characters of scripts that put no spaces between words, for use in a character class: Thai, Lao,
# Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = ("\u0e01-\u0eff\u0f00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff"
            "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")


def per_text(df: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
             schema: str) -> DataFrame:
    """Run ``rows`` over Arrow batches that are small enough for very long texts."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return df.mapInArrow(rows, schema)


def fields(df: DataFrame, columns: Iterable[str]) -> str:
    """The named columns of ``df`` with their types, as a schema string."""
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as bytes; NULL gives an empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def text_of(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo ``divisor``: a fixed split that no label influences.

    A NULL id counts as an empty text.
    """
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def sampled(df: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows of ``df``, or all if there are fewer; the same rows on every run."""
    n = df.count()
    if n <= most:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * most / n))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
