"""Check every report that can be expressed in SQL against its reference query."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from stakelens.plans import get_reports
from stakelens.session import RECOMMENDED_SETTINGS
from stakelens.sources.scratch import materialize
from tests.compare import assert_matches_sql
from tests.conftest import LARGE_DATA_SETTINGS
from tests.registers import write_register

REPORTS = get_reports()
REPORT_SQL_BY_NAME = {
    name: sql
    for name, report in REPORTS.items()
    if (sql := getattr(inspect.getmodule(report), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def folders(data_root, odd_folder, tmp_path_factory):
    empty_folder = write_register(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(data_root / "sf0.001"),
        "odd": odd_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def result_of(request, spark, folders):
    """Run the selected tests' reports concurrently, since small jobs leave most cores idle."""
    large_data_spark = spark.newSession()
    for key, value in (RECOMMENDED_SETTINGS | LARGE_DATA_SETTINGS).items():
        large_data_spark.conf.set(key, value)

    def run_report(name, register):
        return materialize(
            REPORTS[name](
                large_data_spark if register == "odd" else spark, folders[register]
            )
        )

    selected_tests = [
        test for test in request.session.items if "result_of" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["register"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(5)
    futures = {case: pool.submit(run_report, *case) for case in cases}
    yield lambda name, register: futures[name, register].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORT_SQL_BY_NAME)
@pytest.mark.parametrize("register", ["sample", "odd"])
def test_report_matches_reference_sql(result_of, folders, register, name):
    assert_matches_sql(
        result_of(name, register), REPORT_SQL_BY_NAME[name], folders[register]
    )


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("register", ["empty"])
def test_report_returns_no_rows_for_empty_register(result_of, register, name):
    assert result_of(name, register).collect() == []
