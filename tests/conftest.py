import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cuverie.registry import all_jobs
from cuverie.session import build_session
from tests.brute_force.basics import InMemoryTables
from tests.comparing import collect_as_dicts
from tests.odd_tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # The UTC+05:30 offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    # Retry failed tasks once to mimic a cluster.
    return build_session("local[*,2]", spark_conf)


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Map dataset names to directories: two sizes of sample data, handwritten edge cases, and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(samples_dir / "sf0.001"),
        "larger": str(samples_dir / "sf0.01"),
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def inputs(folders):
    """Map dataset names to in-memory tables of plain Python rows."""
    return {name: InMemoryTables(data_dir) for name, data_dir in folders.items()}


@pytest.fixture(scope="session")
def result(request, spark, folders):
    """``result(job, data)`` gives a job's rows, once its columns have been found as ``result_columns.txt`` lists them.

    The jobs that the selected tests name run side by side, once.
    """
    schema_text = (
        Path(__file__).with_name("result_columns.txt").read_text(encoding="utf-8")
    )
    expected_schemas = dict(line.split(": ") for line in schema_text.splitlines())
    jobs, futures = all_jobs(), {}
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]

    def run_job(job, data):
        df = jobs[job](spark, folders[data])
        assert ", ".join(map(" ".join, df.dtypes)) == expected_schemas[job]
        return collect_as_dicts(df)

    def get_rows(job, data):
        job_names = {job} | {
            params["job"]
            for params in test_params
            if "job" in params and params.get("data") == data
        }
        with ThreadPoolExecutor(6) as pool:
            futures.update(
                {
                    (name, data): pool.submit(run_job, name, data)
                    for name in job_names
                    if (name, data) not in futures
                }
            )
        return futures[job, data].result()

    return get_rows


@pytest.fixture(scope="session")
def apply(spark):
    """``apply(rule, texts)`` evaluates a rule's SQL expression on each input string or tuple of strings."""

    def evaluate_rule(rule, texts):
        rows = [text if isinstance(text, tuple) else (text,) for text in texts]
        columns = [f"c{index}" for index in range(len(rows[0]))]
        df = spark.createDataFrame(
            rows, ", ".join(f"{name} string" for name in columns)
        )
        return [
            row["value"]
            for row in collect_as_dicts(df.selectExpr(f"{rule(*columns)} AS value"))
        ]

    return evaluate_rule


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan
