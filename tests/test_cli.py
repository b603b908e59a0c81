import pytest

from larder import cli
from larder.sources.store import StoredTable


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"larder {name}" in capsys.readouterr().out


def test_options_are_passed_to_job_and_result_is_saved(spark, tiny_dir, output):
    options = [
        "--target-per-class",
        "2",
        "--output",
        output,
        "--save",
        f"{output}/result",
    ]
    cli.main(["pull_training_set", tiny_dir, *options])
    assert spark.read.parquet(f"{output}/result").count() == 8
    assert StoredTable(spark, f"{output}/raw_training_set").read().count() == 8


def test_stream_settings_are_exposed_as_options(spark, tiny_dir, capsys):
    cli.main(["stream_error_rates", tiny_dir, "--files-per-batch", "1", "--show", "1"])
    assert "unavailable_share" in capsys.readouterr().out
