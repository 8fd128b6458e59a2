"""Session helpers and the command-line runner."""

from __future__ import annotations
from curbside.session import run_dir, shared_dir, use_wall_clock


def test_shared_folder_and_fresh_run_folders(spark):
    base = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a.startswith(base) and b.startswith(base) and a != b


def test_wall_clock_pins_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        use_wall_clock(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
