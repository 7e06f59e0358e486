"""The command-line runner writes a job's result where it is told."""

from paxflow.__main__ import main
from paxflow.plans import flow
from tests.helpers import as_set


def test_runner_writes_the_job_result(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    main(["net_flow_by_country", root, "--out", f"{scratch}/net"])
    assert as_set(spark.read.parquet(f"{scratch}/net")) == as_set(flow.net_flow_by_country(spark, root))
