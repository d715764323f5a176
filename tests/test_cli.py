import pytest

from replycast import cli
from replycast.jobs import get_all_jobs
from replycast.sources.llm_service import connect_openai


def parse(*args: str) -> dict:
    return vars(cli.build_parser().parse_args([*args, "--data-dir", "data"]))


def test_job_runs_with_options_and_writes_result(spark, tiny, output_dir):
    cli.main(
        [
            "precision_at_k",
            "--data-dir",
            tiny,
            "--sizes",
            "2",
            "3",
            "--result-dir",
            output_dir,
        ]
    )
    assert {row.k for row in spark.read.parquet(output_dir).collect()} == {2, 3}


def test_parses_json_settings_and_resolves_import_paths():
    settings = parse("train_and_export_model", "--settings", '{"n_trees": 5}')[
        "settings"
    ]
    assert (settings.n_trees, settings.max_depth) == (5, 3)
    connect = parse(
        "llm_enrichment_job",
        "--connect",
        "replycast.sources.llm_service:connect_openai",
    )["connect"]
    assert connect is connect_openai


def test_reads_secret_from_environment(monkeypatch):
    # Dummy secret for testing.
    monkeypatch.setenv(cli.SECRET_ENV_VAR, "open sesame")
    assert parse("pseudonymize_contacts")["secret"] == "open sesame"


def test_help_prints_usage_for_every_job(capsys):
    parser = cli.build_parser()
    for args in [["--help"], *[[name, "--help"] for name in get_all_jobs()]]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(args)
        assert "usage: replycast" in capsys.readouterr().out
