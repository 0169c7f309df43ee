"""Shared pytest fixtures for the Spark session and test data directories."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from reelkin.operators import layout
from reelkin.session import build_session
from reelkin.sources.tables import SCHEMAS
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("reelkin-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def empty_data(tiny_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        schema = pq.read_schema(f"{tiny_data}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_data(tiny_data, tmp_path_factory):
    """Write the tiny tables plus the edge-case rows from ``tests.awkward``, in shuffled order."""

    def add_row_numbers(rows):
        return [(10**6 + 3 * index, *row) for index, row in enumerate(rows)]

    edge_cases = {
        "ratings": awkward.RATINGS,
        "movies": awkward.MOVIES,
        "movie_tags": awkward.MOVIE_TAGS,
        "graph_lines": add_row_numbers(zip(awkward.GRAPH_LINES)),
        "name_lines": add_row_numbers(zip(awkward.NAME_LINES)),
        "zones": awkward.ZONES,
        "zone_files": add_row_numbers(zip(awkward.ZONE_FILES)),
    }
    for name, files in awkward.FILES.items():
        edge_cases[name] = add_row_numbers(
            (file, line) for file, lines in files.items() for line in lines
        )

    data_dir = tmp_path_factory.mktemp("awkward")
    for name in SCHEMAS:
        table = pq.read_table(f"{tiny_data}/{name}.parquet")
        extra_rows = [
            dict(zip(table.column_names, row)) for row in edge_cases.get(name, [])
        ]
        rows = table.to_pylist() + extra_rows
        random.Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session configuration for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
