"""Sum vectors that many tasks have made, in rounds of bounded groups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlock.session import cut_lineage

FAN = 16


def tree_sum(rows: DataFrame, dtype: str) -> DataFrame:
    """Add up the vectors of each `key`: rows of `key long, part long, vector binary`, whose vectors hold numbers of type `dtype`.

    No task holds more than `FAN` vectors of a key in any round, however many
    parts there are. Vectors of one key have one length; a part may lack.
    """

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(vector.as_py(), dtype) for vector in table.column("vector"))
        return pa.table([table.column("key")[:1], pa.array([table.column("part")[0].as_py() // FAN]), pa.array([total.tobytes()])], names=["key", "part", "vector"])

    rows = cut_lineage(rows)
    parts = (rows.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        rows = rows.groupBy("key", F.expr(f"part div {FAN}")).applyInArrow(add, "key long, part long, vector binary")
        parts = -(-parts // FAN)
    return rows.select("key", "vector")
