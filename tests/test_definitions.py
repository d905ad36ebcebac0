"""Tests that every query with a SQL definition matches it exactly on the sample and edge-case datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import run_sql, to_row_multiset
from tillhouse.catalog import get_package_queries
from tillhouse.definitions import list_defined_queries, load_sql_definition

QUERY_CASES = [
    (package, name)
    for package in ("streaming", "plans", "operators", "reports")
    for name in list_defined_queries(package)
]

# Columns excluded from the comparison because more than one value is valid.
NONDETERMINISTIC_COLUMNS = {"log_redelivery_filter": ["seq"]}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def outcomes(request, spark, harsh_spark, sample_data, awkward_data):
    """Yield futures for the selected cases, run concurrently because a single case leaves most cores idle."""
    datasets = {
        "sample": (spark, str(sample_data / "sf0.001")),
        "awkward": (harsh_spark, awkward_data),
    }

    def run_case(package, name, shop):
        session, data_dir = datasets[shop]
        result_df = get_package_queries(package)[name](session, data_dir)
        return (
            result_df,
            result_df.toArrow(),
            run_sql(data_dir, load_sql_definition(package, name)),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["shop"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["sample", "awkward"])
@pytest.mark.parametrize(("package", "name"), QUERY_CASES)
def test_query_matches_sql_definition(outcomes, package, name, shop, capsys):
    result_df, actual, expected = outcomes[name, shop].result()
    ignored_cols = NONDETERMINISTIC_COLUMNS.get(name, [])

    assert actual.column_names == expected.column_names
    assert to_row_multiset(actual, ignored_cols) - to_row_multiset(
        expected, ignored_cols
    ) == to_row_multiset(expected, ignored_cols) - to_row_multiset(actual, ignored_cols)
    assert actual.num_rows or shop == "sample"

    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
