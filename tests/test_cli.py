import pytest

from pairwright.cli import main
from pairwright.plans.catalogue import JOBS
from tests.support import read_report


@pytest.fixture(autouse=True)
def requested_settings(spark, monkeypatch):
    """Patch the CLI to use the test SparkSession and capture the settings it requests."""
    captured = {}

    def fake_build_session(name, settings):
        captured.update(settings)
        return spark

    monkeypatch.setattr("pairwright.cli.build_session", fake_build_session)
    return captured


def test_forwards_options_and_saves_result(
    spark, odd_dir, tmp_path, requested_settings
):
    main(
        [
            "top_questions",
            odd_dir,
            "--n",
            "3",
            "--conf",
            "a=b=c",
            "--result-dir",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
    assert requested_settings == {"a": "b=c"}


def test_writes_to_output_dir_and_prints_result(odd_dir, tmp_path, capsys):
    main(["split_random", odd_dir, "--output-dir", str(tmp_path)])
    assert len(read_report(tmp_path, "split_sizes")) == 3
    assert "train" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
