import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import pytest

from tests.shops import generate_edge_case_tables, write_shop_tables
from tillhouse.operators import joins
from tillhouse.session import local_session
from tillhouse.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # This zone has a DST gap from 00:00 to 01:00 on 2022-10-02, which must not affect wall-clock timestamps.
        "spark.sql.session.timeZone": "America/Asuncion",
    }
    session = local_session(4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(settings):
    """Treat every table as too large to broadcast."""
    settings(
        {joins.BROADCAST_LIMIT_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


@pytest.fixture
def salted_keys(no_broadcasts, monkeypatch) -> set[tuple[str, ...]]:
    """Record the join key columns in which `lookup_join` detects a hot key to salt."""
    skewed_join_keys = set()
    original_hot_keys = joins.hot_keys

    def spy_hot_keys(df, keys):
        if hot_keys := original_hot_keys(df, keys):
            skewed_join_keys.add(tuple(keys))
        return hot_keys

    monkeypatch.setattr(joins, "hot_keys", spy_hot_keys)
    return skewed_join_keys


@pytest.fixture
def lost_shuffles(spark):
    """Simulate executor loss by unregistering all shuffle output every two seconds."""
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(2):
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        yield
        stop_event.set()
    future.result()


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def small_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_shop_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def exports(tmp_path) -> tuple[str, str]:
    """Write a synthetic events directory and item file, and return their paths.

    The events include a burst spanning a month boundary, a malformed file and an unexpected file.
    """
    lines_by_file = {
        "data_2022_oct.csv": ["2022-10-31 23:59:59 UTC,purchase,1,$30.00,1,"],
        "data_2022_nov.csv": [
            "2022-11-01 00:00:00 UTC,purchase,1,30.00,2,",
            "2022-11-05 08:00:00,view,2,,3,",
        ],
        "data_2022_dec.csv": ["2022-12-05 08:00:00,view,2,,4,", "2022-12-05 08:0"],
        "staff.csv": ["2022-11-06 08:00:00,view,2,,5,"],
        "customers.csv": ["2022-11-07 08:00:00,view,2,,6,"],
    }
    (tmp_path / "events").mkdir()
    for name, lines in lines_by_file.items():
        (tmp_path / "events" / name).write_text("\n".join(["header", *lines, ""]))
    (tmp_path / "item.csv").write_text("header\n1,5,home,acme\n1,,,\n")
    return str(tmp_path / "events"), str(tmp_path / "item.csv")
