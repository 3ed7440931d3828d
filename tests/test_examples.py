"""Test each report against its worked example. Queries run concurrently, and each test waits for its own result."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import CATALOGUE_DDL, REQUEST_DDL, make_event_table, table
from tests.comparison import assert_same_rows
from tests.examples import EXAMPLES, Example
from watchstats.plans.catalog import get_named_queries


def write_inputs(example: Example, data_dir: Path) -> str:
    line_rows = [
        (*file_key, *numbered_line)
        for file_key, lines in example.files.items()
        for numbered_line in enumerate(lines, 1)
    ]
    tables = {
        "playback_events": make_event_table(example.events),
        "run_requests": table(example.requests, REQUEST_DDL),
        "title_catalogue": table(example.catalogue, CATALOGUE_DDL),
        "log_lines": table(
            line_rows, "folder string, file_name string, line_no long, line string"
        ),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    def run_query(name: str, data_dir: str) -> list:
        return get_named_queries()[name](spark, data_dir).collect()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        name: write_inputs(EXAMPLES[name], tmp_path_factory.mktemp(name))
        for name in selected_names
    }
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_query, name, data_dir)
        for name, data_dir in input_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)
