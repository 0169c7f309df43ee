"""Tests for file and database readers. All malformed lines and credentials are synthetic."""

import uuid

import pytest
from reelkin.sources.csv_files import read_inferred_csv
from reelkin.sources.geojson import read_documents
from reelkin.sources.layouts import RATINGS
from reelkin.sources.lines import read_lines
from reelkin.sources.tables import load
from tests.support import rows_of


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes the given files to a new directory and returns its path."""

    def write_files(**contents):
        path = tmp_path / uuid.uuid4().hex
        path.mkdir()
        for name, content in contents.items():
            (path / name).write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        return str(path)

    return write_files


def test_lines_are_numbered_across_files_and_splits(spark, folder, configure):
    configure("spark.sql.files.maxPartitionBytes", "100")
    large_file_lines = [f"line {n}" * (n % 3) for n in range(200)]
    path = folder(
        b="\n".join(large_file_lines), a=b"caf\xe9\r\n\r\nend", c="", d="last\n"
    )
    expected = ["caf�", "", "end", *large_file_lines, "last"]
    assert rows_of(read_lines(spark, path), "line_no", "line") == list(
        enumerate(expected, start=1)
    )


@pytest.mark.parametrize(
    "content", ["", "movieId,userId\n"], ids=["empty", "only a header"]
)
def test_csv_without_rows_has_expected_columns(spark, folder, content):
    ratings_df = read_inferred_csv(spark, folder(a=content), RATINGS)
    assert sorted(ratings_df.columns) == sorted(field.name for field in RATINGS)
    assert ratings_df.count() == 0


def test_documents_are_numbered_in_filename_order(spark, folder):
    path = folder(**{"b 2.geojson": "{\n}", "a.geojson": "{}"})
    assert rows_of(read_documents(spark, path)) == [(1, "{}"), (2, "{\n}")]
