"""Map functions with per-task setup and teardown.

``rich_map`` runs a user object over each task's rows through ``mapInPandas``: ``open`` once when
the task starts, ``map`` on every Arrow batch, ``close`` once at the end, also when the task fails.
``AccessLineParser`` is such a function for access-log lines: its setup compiles the patterns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

INT64_MIN, INT64_MAX = -(1 << 63), (1 << 63) - 1


class RichMapFunction:
    """Base class: override ``map`` and, when needed, ``open`` and ``close``."""

    def open(self, context: TaskContext | None) -> None:
        pass

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def close(self) -> None:
        pass


def rich_map(df: DataFrame, factory: Callable[[], RichMapFunction], schema: str) -> DataFrame:
    """Apply the function made by ``factory`` to every partition, with setup and teardown per task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = factory()
        fn.open(TaskContext.get())
        try:
            for batch in batches:
                yield fn.map(batch)
        finally:
            fn.close()
    return df.mapInPandas(run, schema)


class AccessLineParser(RichMapFunction):
    """Parse ``time,domain,traffic`` lines into typed columns, dropping lines that do not parse.

    Each Arrow batch is parsed with vectorised pandas string operations; setup compiles the line
    pattern once per task.
    """

    schema = "seq bigint, time bigint, domain string, traffic bigint"

    def open(self, context):
        self._pattern = re.compile(r"(?s)^([+-]?[0-9]+),([^,]*),([+-]?[0-9]+)(?:,.*)?\Z")

    @staticmethod
    def _fits_int64(text: pd.Series) -> pd.Series:
        digits = text.str.lstrip("+-").str.lstrip("0")
        fits = (digits.str.len() <= 18).to_numpy(dtype=bool)
        for i in np.flatnonzero(~fits):  # only numbers of 19 digits or more need an exact check
            fits[i] = INT64_MIN <= int(text.iloc[i]) <= INT64_MAX
        return pd.Series(fits, index=text.index)

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        parts = batch["line"].astype("string").str.extract(self._pattern)
        matched = parts[0].notna()
        parts, seq = parts[matched], batch["seq"][matched]
        keep = self._fits_int64(parts[0]) & self._fits_int64(parts[2])
        parts, seq = parts[keep], seq[keep]
        return pd.DataFrame({"seq": seq.astype("int64"), "time": parts[0].map(int).astype("int64"),
                             "domain": parts[1].astype(object), "traffic": parts[2].map(int).astype("int64")})

    def close(self):
        self._pattern = None
