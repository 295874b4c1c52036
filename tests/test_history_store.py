from __future__ import annotations

from datetime import datetime, timezone

import pytest
from gridlock.sources import upserts


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write(spark, folder, incidents, changes):
    """Made-up incidents (id, status, modified) and updates (update, incident, time, status)."""
    rows = [(i, s, None, None, m) for i, s, m in incidents]
    spark.createDataFrame(rows, "id long, status string, closed_datetime string, resolved_datetime string, modified_datetime string").write.mode("overwrite").parquet(f"{folder}/incidents.parquet")
    rows = [(u, i, at(t), s, f"closed {u}", None) for u, i, t, s in changes]
    spark.createDataFrame(rows, "update_id long, incident_id long, updated_at timestamp, status string, closed_datetime string, resolved_datetime string").write.mode("overwrite").parquet(f"{folder}/incident_updates.parquet")
    return str(folder)


def test_a_failed_run_leaves_the_table_as_it_was(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    assert upserts.upsert(rows, path, ["id"]) > 0
    broken = rows.selectExpr("id", "if(id = 2, raise_error('stop'), 'c') as name")
    with pytest.raises(Exception, match="stop"):
        upserts.upsert(broken, path, ["id"])
    spark.createDataFrame([(1, "half")], "id long, name string").write.parquet(f"{path}/rows/run=unfinished/bucket=1")  # written, but never noted
    assert {tuple(r) for r in upserts.read_current(spark, path, "id long, name string").collect()} == {(1, "a"), (2, "b")}
