"""Tests for configuration, the CLI and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom import cli
from riskloom.config import Config, FeatureGroups
from riskloom.session import materialize, get_shared_dir
from riskloom.sources.outputs import SnapshotTable

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "config.example.yaml"


def test_example_config_matches_defaults():
    assert Config.load(EXAMPLE_CONFIG_PATH) == Config("data", "output")


def test_unknown_config_key_is_rejected(tmp_path):
    (tmp_path / "config.yaml").write_text("data_dir: data\ntrain: {test_share: 0.3}")
    with pytest.raises(TypeError, match="test_share"):
        Config.load(tmp_path / "config.yaml")


@pytest.mark.parametrize(
    "groups", [{"numeric": ["TARGET"]}, {"numeric": ["mob"], "ordinal": ["MOB"]}]
)
def test_feature_groups_reject_target_and_duplicates(groups):
    with pytest.raises(ValueError):
        FeatureGroups(**groups)


def test_cli_runs_job_and_saves_result(spark, small_data, tmp_path, capsys):
    dir_args = ["--data-dir", small_data, "--output-dir", str(tmp_path)]
    cli.main(
        [
            "applicant_features",
            "--config",
            str(EXAMPLE_CONFIG_PATH),
            *dir_args,
            "--save-result",
        ]
    )
    assert (
        SnapshotTable(spark, str(tmp_path / "applicant_features" / "result"))
        .read()
        .count()
        == 300
    )
    assert "employment_bkt" in capsys.readouterr().out


def test_materialize_writes_to_session_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
