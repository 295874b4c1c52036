"""The feature table reads times and finds its cap before incidents meet their history."""

from gridlock.plans.modeling import feature_frame
from gridlock.sources.tables import RAW_INCIDENT_SCHEMA


def invented(id: int, **values) -> dict:
    """An incident made up for the test."""
    day = f"2024-03-{id + 1:02d}"
    known = {"id": id, "event_type": "unplanned", "status": "closed", "start_datetime": f"{day} 10:00:00", "created_date": day, "latitude": 12.9, "longitude": 77.6}
    return known | {"closed_datetime": f"{day}T10:{id + 10}:00Z"} | values


def test_times_are_parsed_once_and_the_cap_is_that_of_all_incidents(spark, tmp_path):
    rows = [invented(i) for i in range(21)] + [invented(21, latitude=None), invented(22, status="active", closed_datetime=None), invented(3)]
    spark.createDataFrame(rows, RAW_INCIDENT_SCHEMA).write.parquet(str(tmp_path / "incidents.parquet"))
    spark.createDataFrame([], "holiday_date date, holiday_name string").write.parquet(str(tmp_path / "holidays.parquet"))
    table = feature_frame(spark, str(tmp_path))
    plan = table._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "00:00:00z" not in plan  # added to dates without a time when text is parsed
    found = {r.id: r for r in table.collect()}
    assert len(found) == 23 and found[22].clearance_time_minutes is None
    assert found[0].clearance_time_minutes == 10 and found[21].clearance_time_minutes == 29.95  # 95 % of the way from 10 to 31
    assert [found[i].events_within_1km for i in (0, 1, 20, 21)] == [0, 1, 20, 0]
