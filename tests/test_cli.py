"""End-to-end CLI tests, from synthetic CSV files to result tables."""

import re
from pathlib import Path

import pytest

from matinee.cli.commands import table_jobs
from matinee.cli.main import main
from matinee.plans.reports_sql import ACTIVE_USERS, REPORT_TABLE_KEYS
from matinee.recommender.model import FactorModel
from matinee.sinks.archive import RatingArchive
from matinee.sinks.result_store import REPORT_TABLES, ResultStore
from matinee.sources.tables import read_table
from matinee.streaming.live_reports_sql import CURRENT_RATINGS
from tests.support import (
    assert_top_k_matches_brute_force,
    assert_matches_sql,
    rows,
    read_usable_ratings,
    vectors,
)

INPUT_FILES = {
    "movies.csv": 'movieId,title,genres\n1,"Moth, The (1993)",Drama\n2,Kite (2001),Comedy\nbad\n',
    "history.csv": "".join(
        f"{user},{movie},3.5\n" for user in (7, 8) for movie in (1, 2) * 5
    ),
    "ratings.csv": "userId,movieId,rating\n9,1,5.0,1700000000\n9,2,0\nbroken\n",
}


@pytest.fixture
def run(spark, tmp_path):
    """Write the input files and return a CLI runner that expands ``@`` to their directory."""
    for name, text in INPUT_FILES.items():
        (tmp_path / name).write_text(text)
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


@pytest.mark.parametrize(
    "line",
    [
        "",
        "create-tables",
        "publish topics movies.csv movies",
        "publish topics movies.csv movies m extra",
        "consume movies ratings history.csv movies.csv 7",
        "consume movies ratings history.csv movies.csv nobody topics",
        "run no_such_job data",
        "export store activeusers --option no-value",
    ],
)
def test_invalid_arguments_print_usage_and_exit_with_code_1(line, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(line.split())
    assert exc_info.value.code == 1
    assert "usage:" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("scope", "title"), [("cumulative", "Moth, The (1993)"), ("batch", '"Moth')]
)
def test_create_tables_publish_and_consume(
    spark, run, tmp_path, monkeypatch, scope, title
):
    monkeypatch.setattr("matinee.sources.topics.time.time_ns", lambda: 10**18)
    assert run("create-tables @/store") == 0
    assert run("publish @/topics @/movies.csv films m") == 0
    assert run("publish @/topics @/ratings.csv votes r") == 0
    options = f"--store @/store --scope {scope} --report-user 9 --once"
    assert (
        run(f"consume films votes @/history.csv @/movies.csv 7 @/topics {options}") == 0
    )

    store = ResultStore(spark, str(tmp_path / "store"))
    assert rows(store["max_min_ratings"].read()) == [
        (1, title, 5.0, 3.5, 3),
        (2, "Kite (2001)", 3.5, 0.0, 3),
    ]
    assert rows(store["movies_rated_by_specific_user"].read()) == [(9, 2)]
    assert rows(store["not_rated_movies"].read()) == [(9, "Kite (2001)", 0.0)]
    recommended = [row[:2] for row in rows(store["top_n_recommendations"].read())]
    assert recommended == [(7, "Kite (2001)"), (7, "Moth, The (1993)")]
    assert rows(store["predict_ratings"].read()) == [(pytest.approx(3.5, abs=0.1),)]


def test_strict_consumer_fails_until_bad_messages_are_quarantined(
    spark, run, tmp_path, capsys
):
    assert run("publish @/topics @/ratings.csv votes r") == 0
    cmd = "consume films votes @/history.csv @/movies.csv 7 @/topics --store @/store --once"
    cmd = f"{cmd} --strict"
    table = ResultStore(spark, str(tmp_path / "store"))["activeusers"]
    assert run(cmd) == 2
    assert "broken,r" in capsys.readouterr().out
    assert rows(table.read()) == []
    assert run(f"{cmd} --set-aside") == 0
    assert rows(table.read()) == [(7, 10), (8, 10), (9, 2)]


def test_recommend_then_export(spark, run, tmp_path):
    assert (
        run("recommend votes @/history.csv @/movies.csv 8 @/topics --store @/store")
        == 0
    )
    assert run("export @/store top_n_recommendations --format json --output @/out") == 0
    exported = spark.read.json(str(tmp_path / "out")).select("userid", "title")
    assert rows(exported) == [(8, "Kite (2001)"), (8, "Moth, The (1993)")]


def test_invalid_input_exits_with_code_2(run, tmp_path):
    assert run("publish @/topics @/absent.csv films m") == 2
    assert run("check-history @/ratings.csv") == 2
    assert run("load-history @/ratings.csv @/loaded --strict") == 2
    assert {entry.name for entry in tmp_path.iterdir()} == set(INPUT_FILES)


def test_loads_valid_rows_and_quarantines_malformed_lines(spark, run, tmp_path):
    assert run("check-history @/history.csv") == 0
    assert run("load-history @/history.csv @/past --strict") == 0
    assert run("load-titles @/movies.csv @/catalog") == 0
    assert spark.read.parquet(str(tmp_path / "past/ratings")).count() == 20
    assert spark.read.parquet(str(tmp_path / "catalog/titles")).count() == 2
    quarantine = spark.read.parquet(str(tmp_path / "catalog/quarantine"))
    assert rows(quarantine.select("line_no", "line")) == [(4, "bad")]


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    for name, job in table_jobs().items():
        assert name in help_text and job.__doc__.splitlines()[0] in help_text


def test_docs_list_every_job():
    page = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", page, re.MULTILINE)) == set(table_jobs())


def test_job_retains_tables_only_when_requested(
    spark, run, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "matinee.runtime.shared_root", lambda _: str(tmp_path / "shared")
    )
    assert run(f"run report_active_users {sample_dir} --output @/active") == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "active")), ACTIVE_USERS, sample_dir
    )
    assert run(f"run load_movie_titles {sample_dir}") == 0
    assert run(f"run load_movie_titles {sample_dir} --keep-in @/kept") == 0
    assert list((tmp_path / "shared/matinee").iterdir()) == []
    assert {table.name for table in tmp_path.glob("kept/*/*")} == {
        "titles",
        "quarantine",
    }


def test_saved_model_supports_warm_start_scoring_and_top_k(
    spark, run, odd_dir, tmp_path
):
    assert run(f"train {odd_dir} @/first") == 0
    assert run(f"train {odd_dir} @/model --start-from @/first --iterations 1") == 0
    model = FactorModel.load(spark, str(tmp_path / "model"))
    assert (model.settings.rank, model.settings.iterations) == (20, 1)

    assert run(f"score @/model {odd_dir}/score_requests.parquet --output @/scores") == 0
    requests = read_table(spark, odd_dir, "score_requests")
    assert rows(spark.read.parquet(str(tmp_path / "scores"))) == rows(
        model.score(requests)
    )

    assert (
        run(f"top-movies @/model --count 2 --unseen-in {odd_dir} --output @/lists") == 0
    )
    top_k = spark.read.parquet(str(tmp_path / "lists"))
    seen = {r[:2] for r in read_usable_ratings(odd_dir)}
    assert_top_k_matches_brute_force(
        rows(top_k), vectors(model.users), vectors(model.movies), 2, seen
    )


def test_follow_resumes_and_processes_new_files(spark, run, odd_dir, tmp_path):
    live = read_table(spark, odd_dir, "ratings_live")
    for predicate in ("arrival_no < 700", "arrival_no >= 700"):
        live.filter(predicate).write.mode("append").parquet(
            str(tmp_path / "data/ratings_live.parquet")
        )
        assert run("follow current-ratings @/data @/job --once") == 0
    assert run("follow current-ratings @/data @/job --once --output @/current") == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "current")), CURRENT_RATINGS, odd_dir
    )


def test_mirror_receives_all_stored_rows(spark, run, odd_dir, tmp_path):
    mirror_options = "--mirror parquet --mirror-option path=@/copy/{table}"
    assert run(f"refresh {odd_dir} @/store {mirror_options}") == 0
    store = ResultStore(spark, str(tmp_path / "store"))
    for name in REPORT_TABLES:
        assert rows(spark.read.parquet(str(tmp_path / "copy" / name))) == rows(
            store[name].read()
        )


def test_refresh_and_archive_are_idempotent(spark, run, sample_dir, tmp_path):
    for _ in range(2):
        assert run(f"refresh {sample_dir} @/store") == 0
        assert run(f"archive {sample_dir} @/archive") == 0
    keys = ResultStore(spark, str(tmp_path / "store")).report_keys()
    assert_matches_sql(keys, REPORT_TABLE_KEYS, sample_dir)
    assert RatingArchive(spark, str(tmp_path / "archive")).read().count() == len(
        read_usable_ratings(sample_dir)
    )
