from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock, patch

import pytest

from logweir.storage import Storage


def test_exactly_one_concurrent_publish_succeeds_per_path(spark, tmp_path):
    storage = Storage(spark)
    num_writers = 8
    names = [f"note {number} é" for number in range(20)]
    barrier = Barrier(num_writers)

    def publish(name: str, writer_id: int) -> None:
        barrier.wait()
        storage.publish_text(f"{tmp_path}/notes/{name}", str(writer_id))

    for name in names:
        with ThreadPoolExecutor(num_writers) as pool:
            futures = [
                pool.submit(publish, name, writer_id)
                for writer_id in range(num_writers)
            ]
        errors = [future.exception() for future in futures]
        assert (
            sum(isinstance(error, FileExistsError) for error in errors)
            == num_writers - 1
        )
        assert storage.read_text(f"{tmp_path}/notes/{name}") == str(errors.index(None))
    assert {file.name for file in (tmp_path / "notes").iterdir()} == set(names)


def assert_published_once(storage: Storage, location: str) -> None:
    storage.publish_text(location, "first")
    with pytest.raises(FileExistsError):
        storage.publish_text(location, "second")
    assert storage.read_text(location) == "first"


def test_publishes_once_without_hard_link_support(spark, tmp_path):
    with patch.object(Path, "hardlink_to", side_effect=PermissionError):
        assert_published_once(Storage(spark), f"{tmp_path}/note")


def test_publishes_once_on_hadoop_only_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.notes.link./mounted", tmp_path.as_uri())
    assert_published_once(Storage(session), "viewfs://notes/mounted/note")


def test_s3a_publish_uses_conditional_write_instead_of_rename(spark):
    storage, mock_fs = Storage(spark), Mock()
    mock_fs.makeQualified().toString.return_value = "s3a://bucket/note"
    mock_must = mock_fs.createFile().must
    output_stream = mock_must.return_value.build()
    output_stream.close.side_effect = [None, OSError("precondition failed")]
    with patch.object(storage, "_resolve", return_value=(mock_fs, "note")):
        storage.publish_text("s3a://bucket/note", "first")
        with pytest.raises(FileExistsError):
            storage.publish_text("s3a://bucket/note", "second")
    mock_must.assert_called_with("fs.option.create.conditional.overwrite", True)
    mock_fs.rename.assert_not_called()
