import pandas as pd

from modelyard.__main__ import main
from modelyard.jobs.catalog import discover_jobs


def test_list_command_prints_every_job(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())


def test_run_command_writes_result_and_model_to_output_dir(
    spark, awkward_data, tmp_path, capsys
):
    main(["run", "plants.linear_regression", awkward_data, str(tmp_path)])
    assert "intercept" in capsys.readouterr().out and "intercept" in set(
        pd.read_parquet(tmp_path / "result").term
    )
    assert (tmp_path / "model").is_dir()
