"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one Parquet table per name."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that
    later steps neither recompute it nor depend on executors that may go."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fold(key: Column, folds: int = 4) -> Column:
    """Stable fold number of a row: CRC-32 of its key's text, modulo ``folds``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")), F.lit(0)) % folds


def unit_hash(*columns: Column, seed: int = 0) -> Column:
    """A number in [0, 1) that depends only on the values and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df``, marked for broadcast only when it has at most ``rows`` rows.
    Beyond that Spark joins it by shuffling."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def _worker_store() -> types.ModuleType:
    """A place that lives as long as the Python worker does."""
    return sys.modules.setdefault("reelhouse_worker_store", types.ModuleType("reelhouse_worker_store"))


def worker_cache(name: str, limit: int) -> dict:
    """A dictionary that lives as long as the Python worker, so that tasks
    which run one after another share what they have worked out.  A worker
    keeps one at a time, and starts it anew once it holds ``limit`` entries;
    results never depend on it."""
    home = _worker_store()
    if getattr(home, "held", None) != name:
        home.held, home.cache = name, {}
    cache = home.cache
    if len(cache) >= limit:
        cache.clear()
    return cache


def worker_model(name: str, load: Callable[[], Any]) -> Any:
    """What ``load`` returns, loaded once per Python worker.  A worker keeps
    the last one only."""
    home = _worker_store()
    if getattr(home, "model_name", None) != name:
        home.model, home.model_name = load(), name
    return home.model
