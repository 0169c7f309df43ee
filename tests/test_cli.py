"""Test the CLI on small input files. All data and credentials are synthetic."""

import uuid

import pyarrow.parquet as pq
import pytest

from reelkin import cli
from tests.support import read_report_lines, rows_of

FILES = {
    "ratings": "userId,movieId,rating,timestamp\n1,1,4.0,1\n1,2,4.0,2\n2,1,3,3\n2,2,3,4\n2,3,5,5\n",
    "movies": 'movieId,title,genres\n1,One,Saga\n2,"Two, ""The""",Saga\n',
    "graph-lines": "5306 7\n7 173 8\n",
    "name-lines": '5306 "START"\n173 "END"\n7 "MIDDLE"\n',
    "people-lines": "1,Ann,13,5\n2,Bo,21,6\n3,Cy,x,7\n",
    "purchase-lines": "1,a,0.10\n1,b,0.20\n2,a,0.30\n3,a,5\n",
}


@pytest.fixture
def arguments(tmp_path, out):
    """Write the input files and return a function that appends input and output paths to argv."""
    common_args = ["--out", out, "--rating-lines", str(tmp_path / "ratings")]
    for name, text in FILES.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "delivery.txt").write_text(text)
        common_args += [f"--{name}", str(tmp_path / name)]
    return lambda *args: [*args, *common_args]


@pytest.fixture
def run(spark, arguments):
    return lambda *args: cli.run_job(
        spark, cli.build_parser().parse_args(arguments(*args))
    )


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for job in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_similar_items_accepts_movie_id_and_thresholds(run):
    assert run("similar_items").count() == 0
    assert rows_of(run("similar_items", "1", "0.9", "1"), "movie_id", "title") == [
        (2, "Two, The")
    ]


def test_similar_items_uses_imported_scores(run, tmp_path, out):
    (tmp_path / "scores.txt").write_text("((1,2),(0.99,51))\n((1,3),(0.99,50))\n")
    assert (
        cli.main(["import_similarity_text", f"{tmp_path}/scores.txt", "--out", out])
        == 0
    )
    assert rows_of(run("similar_items")) == [(1, 2, "Two, The", 0.99, 51)]


def test_popular_items_infers_schema_and_writes_report(run, out):
    run("popular_items")
    assert "  movie_id: int" in read_report_lines(out, "schemas")
    report = read_report_lines(out, "popular_items")
    assert report == ["   id | movie", "    1 | One", '    2 | Two, "The"']


def test_batch_and_streaming_jobs_tolerate_malformed_rating_files(run, tmp_path):
    header = "timestamp,movieId,userId,rating"
    lines = [header, "6,2,3,4.5", header, "7,two,3,1", "", '8,"2",4,2,extra']
    (tmp_path / "ratings" / "untidy.txt").write_text("\n".join(lines))
    assert rows_of(run("popular_items"), "movie_id", "rating_count") == [(1, 2), (2, 4)]
    assert rows_of(run("stream_latest_ratings"))[-2:] == [
        (3, 2, 4.5, 6, 1),
        (4, 2, 2.0, 8, 1),
    ]


@pytest.mark.parametrize(
    ("ends", "expected"),
    [
        (["7", "8"], "MIDDLE and 8: 1"),
        (["7"], "START and END: 2"),
        (["8", "7"], "8 and MIDDLE: more than 10"),
    ],
)
def test_separation_uses_default_endpoints_unless_both_are_given(
    run, out, ends, expected
):
    run("degrees_of_separation", *ends)
    report = read_report_lines(out, "degrees_of_separation")
    assert report == [f"Degrees of separation between {expected}"]


def test_sql_over_view_accepts_custom_statement(run, out):
    result_df = run(
        "sql_over_view", "--statement", "SELECT sum(num_friends) FROM people"
    )
    assert rows_of(result_df) == [(11,)]
    assert "  age: int" in read_report_lines(out, "people_schema")


def test_people_profile_includes_section_previews(run, out):
    run("people_profile")
    report = read_report_lines(out, "people_profile")
    assert report[report.index("Preview of under_21") + 2] == "  1 | Ann | 13 | 5"


def test_rankings_are_written_in_order(run, out):
    run("spend_by_customer")
    run("rating_histogram")
    assert pq.read_table(f"{out}/spend_by_customer")["customer_id"].to_pylist() == [
        3,
        1,
        2,
    ]
    assert pq.read_table(f"{out}/rating_histogram")["rating"].to_pylist() == [
        "3",
        "4.0",
        "5",
    ]


def test_streaming_jobs_ingest_input_files(run):
    assert run("stream_latest_ratings").count() == 5
    assert run("stream_spend_by_customer").count() == 3
    assert run("stream_vertex_degree").count() == 4


def test_result_is_printed_and_saved(spark, arguments, tmp_path, capsys):
    assert (
        cli.main(arguments("most_connected_vertex", "--save", f"{tmp_path}/saved")) == 0
    )
    assert "MIDDLE" in capsys.readouterr().out
    assert rows_of(spark.read.parquet(f"{tmp_path}/saved")) == [(7, "MIDDLE", 2)]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        (["sql_over_view", "--strict"], "3,Cy,x,7"),
        (["zone_validation"], "reads zones"),
        (["zone_validation", "--zones", "places"], "DB_URL"),
    ],
)
def test_failures_exit_nonzero_with_error_message(
    arguments, capsys, monkeypatch, words, complaint
):
    monkeypatch.delenv("DB_URL", raising=False)
    assert cli.main(arguments(*words)) == 1
    assert complaint in capsys.readouterr().err
