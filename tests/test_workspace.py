from pathlib import Path
from types import SimpleNamespace

import pytest

from visitbook import workspace
from visitbook.sources.folders import Folder, TemporaryFolder


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(workspace.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_create_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.create_scratch_folder(cluster_session)


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    with pytest.raises(FileExistsError):
        TemporaryFolder(Folder(spark, tmp_path), "kept")


def test_frees_scratch_deletes_intermediates_and_keeps_input_and_result(spark):
    intermediate_files = []

    @workspace.frees_scratch
    def double_ids(df):
        doubled_df = workspace.materialize(df.selectExpr("2 * id AS id"))
        intermediate_files.extend(doubled_df.inputFiles())
        return doubled_df

    input_df = workspace.materialize(spark.range(3))
    result_df = workspace.frees_scratch(lambda df: double_ids(double_ids(df)))(input_df)
    assert (
        sorted(row.id for row in result_df.collect()) == [0, 4, 8]
        and input_df.count() == 3
    )
    assert intermediate_files and not any(
        Path(path.removeprefix("file://")).exists() for path in intermediate_files
    )


def test_is_small_uses_input_file_size_not_plan_estimates(spark, configure):
    df = workspace.materialize(spark.range(50_000).selectExpr("xxhash64(id) AS id"))
    assert workspace.is_small(df) and workspace.materialize_if_large(df) is df
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    assert not workspace.is_small(df.limit(1))
    assert workspace.is_small(workspace.materialize_if_large(df.limit(1)))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert workspace.run_concurrently(
        spark, [spark.range(n).count for n in range(3)]
    ) == [0, 1, 2]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
