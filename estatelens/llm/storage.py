"""Intermediate tables and Arrow helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet under the session's shared checkpoint folder and read it back.

    Later steps then start from these files, so an executor lost afterwards costs no more than
    the tasks it was running.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rest_packed(df: DataFrame, used: list[str], replaced: list[str] = ()) -> DataFrame:
    """The `used` columns and all others in one struct `_rest`, out of reach of a job's own names.

    Columns that the job itself returns (`replaced`) are left out.
    """
    rest = [c for c in df.columns if c not in used and c not in replaced]
    return df.select(*used, F.struct(*(F.col(f"`{c}`") for c in rest) if rest else [F.lit(None).alias("_none")]).alias("_rest"))


def rest_unpacked(df: DataFrame) -> DataFrame:
    """Undo `rest_packed`, with the columns the job added at the end."""
    rest = [c for c in df.schema["_rest"].dataType.names if c != "_none"]
    at = df.columns.index("_rest")
    return df.select(*df.columns[:at], *(F.col(f"_rest.`{c}`") for c in rest), *df.columns[at + 1 :])


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about `limit` bytes each, or one longer row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    first, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held and held + size > limit:
            yield first, row
            first, held = row, 0
        held += size
    if first < len(sizes):
        yield first, len(sizes)
