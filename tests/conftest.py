import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import Row, SparkSession

from tests.odd_data import write_edge_case_tables
from watchstats.operators.skew import HOT_KEY_ROWS_SETTING
from watchstats.plans.cleaning import clean_events
from watchstats.schema import PAIR_KEYS
from watchstats.session import build_session, settings_changed


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(settings_changed(spark, settings))


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_route(request, configure) -> None:
    """Run a test twice: once with the defaults, and once treating every key with more than two rows as a hot key."""
    if request.param == "hot keys":
        configure({HOT_KEY_ROWS_SETTING: 2})


@pytest.fixture
def grouped_rows(spark, monkeypatch) -> list[int]:
    """Record the input row count of each subsequent `groupBy` whose keys include viewer and title."""
    row_counts, df_class = [], type(spark.range(0))
    original_group_by = df_class.groupBy

    def group_by_spy(df, *keys):
        if set(PAIR_KEYS) <= set(df.select(*keys).columns):
            row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(df_class, "groupBy", group_by_spy)
    return row_counts


class SampleDataset(NamedTuple):
    """A data directory and its collected plays, for brute-force checks."""

    data_dir: str
    plays: list[Row]


@pytest.fixture(scope="session")
def realistic(spark, data_root) -> SampleDataset:
    data_dir = str(data_root / "sf0.01")
    return SampleDataset(data_dir, clean_events(spark, data_dir).collect())


@pytest.fixture(scope="session", params=["realistic", "odd"])
def sample(request, spark, odd_dir) -> SampleDataset:
    if request.param == "realistic":
        return request.getfixturevalue("realistic")
    return SampleDataset(odd_dir, clean_events(spark, odd_dir).collect())
