"""Run end-to-end job checks in the background, since a single job on small tables leaves most cores idle."""

import inspect
from concurrent.futures import Executor, Future

from pyspark.sql import SparkSession

from tests.plan_watch import check_plan
from tests.support import assert_matches_reference_query
from tillwise.plans.catalog import JOBS
from tillwise.plans.evidence import evidence_packet
from tillwise.plans.statements import list_statement_names


def submit_job_checks(
    executor: Executor,
    spark: SparkSession,
    job_names: list[str],
    input_dir: str,
    published_dir: str,
) -> dict[str, Future]:
    """Submit a check for each job against ``input_dir``. Report jobs share a single evidence packet build."""
    report_jobs = [
        name
        for name in job_names
        if "published_dir" in inspect.signature(JOBS[name]).parameters
    ]
    build_future = (
        executor.submit(evidence_packet, spark, input_dir, published_dir)
        if report_jobs
        else None
    )

    def check_job(name: str) -> None:
        job_kwargs = {}
        if name in report_jobs:
            build_future.result()
            job_kwargs["published_dir"] = published_dir
        result_df = JOBS[name](spark, input_dir, **job_kwargs)
        check_plan(result_df)
        if name in list_statement_names():
            assert_matches_reference_query(result_df, input_dir, name)
        else:
            result_df.collect()

    return {name: executor.submit(check_job, name) for name in job_names}
