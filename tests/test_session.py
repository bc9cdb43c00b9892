from types import SimpleNamespace

import pytest

from ledgerhouse.files import HadoopPath
from ledgerhouse.session import (
    CHECKPOINT_DIR_KEY,
    get_checkpoint_root,
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or get_checkpoint_root(
        spark
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_local_session_reuses_default_checkpoint_dir_without_changing_config():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert get_checkpoint_root(session) == get_checkpoint_root(session)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_never_falls_back_to_local_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_short_lived_scratch_deletes_only_folders_created_in_scope(spark):
    outer_folder = create_scratch_folder(spark, "rows")
    with short_lived_scratch():
        scoped_folder = create_scratch_folder(spark, "rows")
    assert [
        HadoopPath(spark, folder).exists() for folder in (outer_folder, scoped_folder)
    ] == [True, False]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = HadoopPath(spark, str(tmp_path))
    (folder / "note").create_text("перший")
    with pytest.raises(FileExistsError):
        (folder / "note").create_text("second")
    assert (folder / "note").read_text() == "перший"
