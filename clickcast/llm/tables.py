"""Reading input tables and writing intermediate ones to the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clickcast.llm.words import text_chunks
from clickcast.session import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the written table.

    This cuts the lineage: a lost executor costs a re-read of files, not a re-run of ``df``.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns_of(docs: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], schema: str) -> DataFrame:
    """Add the columns of ``schema``, computed from chunks of rows with their ``text``, to every row.

    Columns of ``docs`` that have one of these names are replaced.
    """
    added = StructType.fromDDL(schema)
    kept = docs.drop(*added.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([*chunk.columns, *compute(chunk)], names=[*chunk.schema.names, *added.names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))
