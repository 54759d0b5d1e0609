"""Lake registration: counts through the catalog equal the folders' rows; re-registering is harmless."""

from __future__ import annotations

from lakeworks.jobs import lake


def test_register_lake_tables(spark, sf_dir):
    got = {r[0]: r[1] for r in lake.register_lake_tables(spark, sf_dir).collect()}
    assert set(got) == {"steps_bronze", "steps_silver", "heart_bronze", "heart_silver", "heart_gold",
                        "game_bronze", "game_silver", "game_gold"}
    for name, n in got.items():
        assert n > 0, name
    loc = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {lake.DATABASE}.steps_silver").collect()}
    path = loc["Location"]
    assert spark.read.parquet(path).count() == got["steps_silver"]
    again = lake.register_folders(spark, {"steps_silver": (path, ["p_eventdate"])})
    assert again.collect()[0][1] == got["steps_silver"]
    parts = spark.sql(f"SHOW PARTITIONS {lake.DATABASE}.steps_silver").count()
    assert parts > 1
