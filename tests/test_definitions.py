"""Tests that each query with a SQL definition matches it exactly, on both realistic and edge-case data."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from stintlake.queries import all_queries, quality, load_sql_definitions
from tests.comparison import assert_same_rows, run_sql

QUERIES = all_queries()
DEFINITIONS = load_sql_definitions()
LAKE_FIXTURES = ("awkward_dir", "sample_dir")
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas"
)


def assert_scalable(df):
    assert not UNSCALABLE_OPERATOR_PATTERN.search(
        df._jdf.queryExecution().sparkPlan().toString()
    )


@pytest.fixture(scope="module")
def checked_writes():
    """Patch DataFrameWriter so that written DataFrames get the same physical plan check as query results."""

    def with_plan_check(write_method):
        def check_then_write(writer, *args, **kwargs):
            assert_scalable(writer._df)
            write_method(writer, *args, **kwargs)

        return check_then_write

    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("save", "parquet", "json"):
            patch.setattr(
                DataFrameWriter,
                method_name,
                with_plan_check(getattr(DataFrameWriter, method_name)),
            )
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, checked_writes):
    """Run the selected comparisons in a thread pool, since one small query cannot saturate the cores."""

    def compare_with_sql(name: str, data_dir: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        assert_same_rows(result_df, run_sql(data_dir, DEFINITIONS[name]))
        assert_scalable(result_df)

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    futures: dict[tuple, Future] = {
        (case["name"], case["lake"]): pool.submit(
            compare_with_sql, case["name"], request.getfixturevalue(case["lake"])
        )
        for case in selected_cases
    }
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("lake", LAKE_FIXTURES)
@pytest.mark.parametrize("name", [name for name in QUERIES if name in DEFINITIONS])
def test_query_matches_sql_definition(comparisons, name, lake):
    comparisons[name, lake].result()


@pytest.mark.parametrize("lake", LAKE_FIXTURES)
def test_anomaly_report_matches_sql_definition_except_detail_column(
    request, spark, lake
):
    data_dir = request.getfixturevalue(lake)
    report_df = quality.anomaly_report(spark, data_dir)
    assert_same_rows(
        report_df.drop("detail"), run_sql(data_dir, DEFINITIONS["anomaly_counts"])
    )
    for finding in report_df.collect():
        assert (
            1
            <= len(finding.detail.split("; "))
            <= (10 if finding.check_name == "invalid_compound" else 5)
        )


def test_assert_same_rows_detects_value_type_and_duplicate_mismatches(
    spark, awkward_dir
):
    df = spark.range(2)
    assert_same_rows(df, run_sql(awkward_dir, "SELECT unnest([1, 0]) AS id"))
    for mismatched_values in (
        "[0, 2]",
        "[0, 0]",
        "[0, NULL]",
        "[0, 1, 1]",
        "[0.0, 1.0]::DOUBLE[]",
    ):
        with pytest.raises(AssertionError):
            assert_same_rows(
                df, run_sql(awkward_dir, f"SELECT unnest({mismatched_values}) AS id")
            )
