import pytest

from tests.support import make_records, at, collect_multiset, make_fatal_records
from windrow import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_list_prints_jobs_and_queries_with_descriptions(capsys):
    cli.main(["list"])
    lines_by_name = {
        line.split()[0]: line for line in capsys.readouterr().out.splitlines()
    }
    assert (
        "FATAL" in lines_by_name["final_fatal"]
        and "word" in lines_by_name["word_count"]
    )


def test_stream_applies_grace_period_and_result_can_be_saved(spark, topic, tmp_path):
    topic.add(make_fatal_records(10, 70, 20, 100))
    location_args = [
        "--output",
        str(tmp_path / "out"),
        "--state",
        str(tmp_path / "state"),
    ]
    cli.main(
        [
            "stream",
            "--input",
            str(topic.folder),
            *location_args,
            "--grace",
            "30",
            "--once",
        ]
    )
    cli.main(
        ["result", "final_fatal", *location_args, "--save", str(tmp_path / "saved")]
    )
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert list(collect_multiset(saved_df, "window_start", "fatal_count")) == [
        (at(-120), 2)
    ]


def test_superseded_store_versions_are_listed_but_not_deleted(topic, tmp_path, capsys):
    state_args = ["--state", str(tmp_path / "state")]
    location_args = [
        "--input",
        str(topic.folder),
        "--output",
        str(tmp_path / "out"),
        *state_args,
    ]
    for batch_id in range(3):
        topic.add(make_fatal_records(batch_id, first_id=batch_id))
        cli.main(["stream", "--jobs", "level_sample", *location_args, "--once"])
    cli.main(["superseded", *state_args])
    oldest_path = tmp_path / "state/windrow/level_sample/sample/layer_0/batch=0"
    assert (
        capsys.readouterr().out.split() == [str(oldest_path)] and oldest_path.exists()
    )


def test_query_prints_result_rows(data_root, capsys):
    cli.main(["query", "busiest_keys", "--data", str(data_root / "sf0.001")])
    assert "peak_per_minute" in capsys.readouterr().out


def test_settings_are_passed_to_job(spark, topic, tmp_path):
    topic.add(
        make_records(*[(seconds, None, '{"state":"lost"}') for seconds in (1, 2, 11)])
    )
    settings = [
        "final_fatal.field=state",
        "final_fatal.wanted=lost",
        "final_fatal.windows=10",
    ]
    location_args = [
        "--output",
        str(tmp_path / "out"),
        "--state",
        str(tmp_path / "state"),
    ]
    cli.main(
        [
            "stream",
            "--input",
            str(topic.folder),
            *location_args,
            "--once",
            "--set",
            *settings,
        ]
    )
    published_df = spark.read.parquet(str(tmp_path / "out/topic"))
    assert list(collect_multiset(published_df, "msg_value")) == [('{"count":2}',)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["--jobs", "unheard"], "invalid choice"),
        (["--set", "fold.rule=x"], "no setting fold.rule"),
    ],
)
def test_rejects_unknown_jobs_and_settings(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(
            ["stream", *arguments, "--input", "a", "--output", "b", "--state", "c"]
        )
    assert complaint in capsys.readouterr().err
