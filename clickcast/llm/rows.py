"""Helpers shared by the corpus operators: reading tables and grouping sorted rows."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.session import checkpoint_dir, scratch_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table (a file or a folder of part files) of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_bytes(name: str = "text") -> Column:
    """A text column as UTF-8 bytes; null counts as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def unused_name(frame: DataFrame, wanted: str) -> str:
    """A column name that no column of ``frame`` has, so that callers' own columns survive."""
    taken = {c.lower() for c in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` below the shared checkpoint folder and read it back.

    Several later steps then read the same rows instead of computing them
    again, also after an executor is lost.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


#: What this Python worker has built for one operator, with its key.
_KEPT: list = [None, None]


def kept(key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` makes, kept by this Python worker for later tasks that ask for the same key.

    Workers serve one operator after another, so they hold one such thing at a time.
    """
    if _KEPT[0] != key:
        forget_kept()
        _KEPT[:] = [key, build()]
    return _KEPT[1]


def forget_kept() -> None:
    """Free what this Python worker kept for an earlier operator."""
    _KEPT[:] = [None, None]


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` with its lineage cut by a reliable checkpoint in the shared folder."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def whole_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a sorted partition so that no group of equal keys is torn apart."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        same = np.ones(len(batch), dtype=bool)
        for key in keys:
            values = batch[key].to_numpy()
            same &= values == values[-1]
        start = 0 if same.all() else int(np.flatnonzero(~same)[-1]) + 1  # of the batch's last group
        if start == 0:
            if held and any(held[-1][k].iloc[-1] != batch[k].iloc[0] for k in keys):
                yield pd.concat(held, ignore_index=True)
                held = []
            held.append(batch)
            continue
        held.append(batch.iloc[:start])
        yield pd.concat(held, ignore_index=True)
        held = [batch.iloc[start:]]
    if held:
        yield pd.concat(held, ignore_index=True)
