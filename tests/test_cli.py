from types import SimpleNamespace

import pytest

from lagline import cli
from lagline.session import get_shared_dir
from tests.support import to_pandas


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_job_prints_help(run, capsys):
    for job_name in cli.discover_jobs():
        with pytest.raises(SystemExit):
            run(job_name, "--help")
        assert "data_dir" in capsys.readouterr().out


def test_model_settings_are_exposed_as_cli_options(run, awkward_dir, tmp_path):
    options = "--family bi_lstm_model --obs 5 --middle-layers 0 --neurons 3 --epochs 10".split()
    run("score_saved_run", awkward_dir, *options, "--result", tmp_path / "forecasts")
    assert set(to_pandas(tmp_path / "forecasts").model_id) == {2**40 + 3}


def test_job_writes_to_output_dir_and_prints_result(run, awkward_dir, tmp_path, capsys):
    run(
        "incident_etl",
        awkward_dir,
        "--output-dir",
        tmp_path,
        "--last-hour",
        "2019-12-30 00:00:00",
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "quarantine",
        "test_set",
        "training_set",
    ]
    assert "n_incidents" in capsys.readouterr().out


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
