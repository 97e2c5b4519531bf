"""Test staging DataFrames in a temporary workspace."""

from tillhouse.llm.frames import Workspace


def test_workspace_stages_tables_in_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with Workspace(spark) as workspace:
        assert workspace.stage(spark.range(5)).count() == 5
        assert workspace.names() and workspace.path.startswith(checkpoint_dir)
    assert not workspace.exists()
