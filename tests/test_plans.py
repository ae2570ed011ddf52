"""Run every catalog plan against sample, edge-case and empty tables."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import to_arrow_table, assert_same_rows, physical_plan, run_sql
from tickwarden.plans.catalog import PLANS
from tickwarden.plans.crosscheck import crosscheck_sql, crosschecked_plans

# Physical operators that cross join, shuffle to a single partition, or run row-wise Python UDFs.
UNSCALABLE_OPERATORS = (
    "Cartesian",
    "NestedLoopJoin",
    "Exchange SinglePartition",
    "BatchEvalPython",
)


class RunResult(NamedTuple):
    """The output rows of a run, plus the physical plans of its result and all its writes."""

    rows: pa.Table
    plan: str


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield futures for the runs the selected tests need. They are small, so run concurrently.

    A Spark local property attributes each write to its run, even on streaming query threads.
    """
    sc = spark.sparkContext
    write_plans = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def record_write_plan(writer, df) -> None:
        write_plans[sc.getLocalProperty("plan.run")].append(physical_plan(df))
        original_init(writer, df)

    def run_plan(name: str, data_dir: str) -> RunResult:
        sc.setLocalProperty("plan.run", name + data_dir)
        result = PLANS[name](spark, data_dir)
        return RunResult(
            to_arrow_table(result),
            "".join([physical_plan(result), *write_plans[name + data_dir]]),
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    required_runs = dict.fromkeys((case["name"], case["tables"]) for case in selected)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(DataFrameWriter, "__init__", record_write_plan)
        yield {
            (name, tables): pool.submit(run_plan, name, request.getfixturevalue(tables))
            for name, tables in required_runs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", crosschecked_plans())
def test_result_matches_reference_sql(request, outcomes, name, tables):
    expected = run_sql(request.getfixturevalue(tables), crosscheck_sql(name))
    assert_same_rows(outcomes[name, tables].result().rows, expected)


@pytest.mark.parametrize("tables", ["odd_dir"])
@pytest.mark.parametrize("name", PLANS)
def test_edge_case_tables_produce_rows_without_unscalable_operators(
    outcomes, name, tables
):
    rows, plan = outcomes[name, tables].result()
    assert rows.num_rows > 0
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", PLANS)
def test_empty_tables_produce_empty_result(outcomes, name, tables):
    assert outcomes[name, tables].result().rows.num_rows == 0
