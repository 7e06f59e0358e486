"""Results must not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F

from paxflow.plans import board, flow
from tests.helpers import spark_rows


@pytest.fixture
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda: spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "job",
    [flow.tumbling_day_window, flow.flight_key_check, flow.emit_on_window_close, board.flight_time_parse,
     board.board_poll_health, board.arrival_records],
    ids=lambda f: f.__name__,
)
def test_job_gives_the_same_instants_in_any_session_zone(spark, data_dir, far_zone, job):
    root = f"{data_dir}/sf0.001"

    def as_epochs(df):
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return spark_rows(df.select(*cols))

    in_utc = as_epochs(job(spark, root))
    far_zone()
    assert as_epochs(job(spark, root)) == in_utc
