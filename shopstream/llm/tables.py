"""What every operator needs: reliable cuts of the lineage, row identities, and tidy workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.config import new_work_dir, shared_root


def settled(df: DataFrame) -> DataFrame:
    """The rows written to the session's shared checkpoint folder and read from there.

    Cuts the lineage, so that a lost executor costs no long recomputation and
    everything built on the rows sees the same ones.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


_kept: dict[Callable, tuple] = {}


def kept_by_worker(build: Callable) -> Callable:
    """``build``, whose last result a Python worker keeps for its next batches and tasks."""

    @wraps(build)
    def get(*args):
        if get not in _kept or _kept[get][0] != args:
            _kept[get] = args, build(*args)
        return _kept[get][1]

    return get


def release_memory(*keep: Callable) -> None:
    """Gives memory that earlier batches and tasks used in this Python worker back to the system.

    Workers live on between tasks, and what they hold is missing to the next stages of the
    executor. Results of ``kept_by_worker`` functions go too, except those of ``keep``, which the caller uses.
    """
    for get in [get for get in _kept if get not in keep]:
        del _kept[get]
    pa.default_memory_pool().release_unused()
    system = ctypes.CDLL(None)
    if hasattr(system, "malloc_trim"):
        system.malloc_trim(0)


def numbered(docs: DataFrame) -> DataFrame:
    """Each row as (row: long, doc: struct of all its columns).

    ``row`` tells rows apart even where their ids are null or repeat. It follows
    the order of the rows, so the input must be a table or a settled DataFrame,
    which gives the same order each time it is read.
    """
    return docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))


def unpacked(df: DataFrame, doc: str = "doc", **added: Column) -> DataFrame:
    """The columns of the struct ``doc``, with ``added`` beside or instead of them."""
    names = [name for name in df.schema[doc].dataType.names if name not in added]
    return df.select(*(F.col(doc).getField(name).alias(name) for name in names), *(c.alias(n) for n, c in added.items()))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet under the shared checkpoint folder and read from there.

    Like ``settled``, but readers take only the columns that they need, and Spark knows
    the size, so it broadcasts the rows only where they are small.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
