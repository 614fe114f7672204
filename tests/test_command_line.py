"""Tests for settings, the job launcher and the CLI."""

from pathlib import Path

import pytest

from gantryflow import catalog
from gantryflow.cli import main
from gantryflow.deployment import CORE_JOBS, JOBS, Deployment
from gantryflow.settings import Settings, SettingsError, parse_properties
from tests.compare import assert_same_table, run_reference_sql

ROOT = Path(__file__).parent.parent
EXAMPLE_CONFIG = ROOT / "conf" / "example.properties"


@pytest.fixture
def config(awkward_dir, tmp_path):
    config_path = tmp_path / "site.properties"
    config_path.write_text(f"""
        feed.source={awkward_dir}/passage_feed.parquet
        feed.topics=main,spare
        state.dir={tmp_path}/state
        output.dir={tmp_path}/output
        key.separator=|
        checkpoint.table=cards
        checkpoint.initial={awkward_dir}/checkpoints.parquet
        checkpoint.input={awkward_dir}/checkpoint_lines.parquet
        checkpoint.input.format=parquet
        watchlist.plates={awkward_dir}/watchlist.parquet
        watchlist.changes={awkward_dir}/watchlist_changes.parquet
        """)
    return str(config_path)


def test_properties_syntax():
    text = "# note\n! note\n  key.separator = :\nstate.dir: hdfs://host/a=b%c\noutput.dir=old\noutput.dir=#new\n"
    assert parse_properties(text) == {
        "key.separator": ":",
        "state.dir": "hdfs://host/a=b%c",
        "output.dir": "#new",
    }
    with pytest.raises(SettingsError):
        parse_properties("just words")


def test_all_core_jobs_run_and_are_idempotent(spark, awkward_dir, tmp_path, config):
    deployment = Deployment(spark, Settings.load(spark, config))
    for _ in range(2):
        main(["run", "all", "--config", config, "--drain"])
        assert_same_table(
            deployment.summary(), run_reference_sql(awkward_dir, "all_jobs_from_config")
        )
    assert {state_dir.name for state_dir in (tmp_path / "state").iterdir()} == set(
        CORE_JOBS
    ) - {"checkpoint_load_job"}
    assert spark.streams.active == []

    main(
        [
            "result",
            "road_window_speed_job",
            "--config",
            config,
            "--output",
            str(tmp_path / "speeds"),
        ]
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "speeds")),
        run_reference_sql(awkward_dir, "road_window_speed_job"),
    )

    main(
        [
            "run",
            "quarantine_retry_after_load",
            "result_key_export",
            "--config",
            config,
            "--set",
            "clock.second=0",
        ]
    )
    exported_rows = spark.read.parquet(
        f"{deployment.output('result_key_export')}/day_keys"
    ).collect()
    expected = run_reference_sql(awkward_dir, "result_key_export").to_pylist()
    assert {
        (row.result_key.replace("|", ":"), row.result_value) for row in exported_rows
    } == {(row["result_key"], row["result_value"]) for row in expected}


@pytest.mark.parametrize(
    ("override", "complaint"),
    [
        ("key.separator=", "key.separator"),
        ("watchlist.plates=", "watchlist.plates"),
        ("feed.topic=main", "unknown settings"),
        ("batch.seconds=soon", "whole number"),
        ("time.zone=Mars/Olympus", "no known zone"),
        ("index.strict=maybe", "one of"),
        ("batch.files=0", "whole number from 1"),
    ],
)
def test_run_fails_fast_on_missing_or_invalid_setting(
    spark, tmp_path, config, capsys, override, complaint
):
    with pytest.raises(SystemExit):
        main(["run", "all", "--config", config, "--drain", "--set", override])
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "output").exists()


def test_passage_job_can_use_feed_as_source(spark, awkward_dir, config):
    deployment = Deployment(spark, Settings.load(spark, config), drain=True)
    deployment.run(["local_day_flow"])
    counts_df = deployment.result("local_day_flow").selectExpr(
        "string(local_day) AS day", "card", "flux"
    )
    assert_same_table(
        counts_df,
        run_reference_sql(awkward_dir, "checkpoint_day_flow_job").drop_columns(
            "expires_at"
        ),
    )


def test_replays_json_lines_file_from_offset(spark, tmp_path):
    (tmp_path / "cars.json").write_text(
        "".join(f'{{"card":{card}}}\n' for card in range(1, 6))
    )
    settings = [
        f"replay.source={tmp_path}/cars.json",
        "replay.format=json",
        "replay.resume.after=3",
    ]
    settings.append(f"output.dir={tmp_path}")
    main(["run", "feed_replay_job", *(f"--set={setting}" for setting in settings)])
    lines_df = spark.read.parquet(f"{tmp_path}/feed_replay_job/lines").select(
        "send_no", "payload"
    )
    assert sorted(map(tuple, lines_df.collect())) == [
        (1, '{"card":4}'),
        (2, '{"card":5}'),
    ]


def test_report_accepts_parameters_and_writes_output(spark, awkward_dir, tmp_path):
    near_pole_args = [
        "--set",
        "lat=89.99",
        "--set",
        "first_hour=23",
        "--set",
        "last_hour=0",
    ]
    main(
        [
            "report",
            "geo_radius_search",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "found"),
            *near_pole_args,
        ]
    )
    rows = spark.read.parquet(str(tmp_path / "found")).collect()
    assert {round(row.nearest_km, 2) for row in rows} == {1.11}
    assert {row.first_time_s // 3600 % 24 for row in rows} == {23, 0}
    with pytest.raises(SystemExit):
        main(
            [
                "report",
                "geo_radius_search",
                "--data",
                awkward_dir,
                "--set",
                "colour=red",
            ]
        )


def test_example_config_has_required_settings_for_core_jobs(spark):
    deployment = Deployment(spark, Settings.load(spark, str(EXAMPLE_CONFIG)))
    assert all(callable(deployment.prepare(name)) for name in CORE_JOBS)


def test_list_prints_jobs_settings_and_reports(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(
        expected in stdout
        for expected in ("feed_replay_job", "state.dir", "geo_radius_search lon=123.3")
    )


def test_missing_properties_file_exits_with_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["run", "all", "--config", str(tmp_path / "absent.properties")])
    assert "no properties file" in capsys.readouterr().err


def test_describe_prints_summary_for_every_job(capsys):
    for name in JOBS:
        main(["describe", name])
        assert capsys.readouterr().out.startswith(
            catalog.get_report_summary(catalog.REPORTS[name])
        )


def test_report_docs_are_up_to_date():
    docs_text = (ROOT / "docs" / "reports.md").read_text(encoding="utf-8")
    assert [
        name
        for name, report in catalog.REPORTS.items()
        if catalog.get_report_summary(report) not in docs_text
    ] == []
