"""What the corpus operators share: reading, staging and batch-wise Python steps.

A corpus is a table with one row per document: ``doc_id`` (long), ``text``
(string, null counts as empty) and any further columns, which the operators
ignore whatever their names are.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from mediaspend.session import ship_package
from mediaspend.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, so that no other column can clash."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def map_batches(df: DataFrame, step: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Run ``step`` over each partition's Arrow batches.

    ``step`` gets an iterator of batches as dicts of Python lists and yields
    dicts of lists or arrays in the order of ``schema``.
    """
    ship_package(df.sparkSession)
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches):
        for out in step({n: c.to_pylist() for n, c in zip(b.schema.names, b.columns)} for b in batches):
            columns = [pa.array(out[f.name], type=f.type) for f in arrow]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(run, schema)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` equal folds, by the
    CRC-32 of its id as text. A null id is in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
