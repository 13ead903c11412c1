"""Large inboxes need no per-file filesystem call or Spark task. All uploads are synthetic."""

from __future__ import annotations

from unittest.mock import Mock

from shelfledger.sources.files import FileSystem
from shelfledger.streaming.replay import replay_uploads
from tests.builders import PRICE_HEADER, create_input_df


def test_finds_empty_local_files_with_single_listing(spark, tmp_path):
    inbox = tmp_path / "100% of the inbox"
    (inbox / "deep").mkdir(parents=True)
    for name, text in {
        "1.csv": PRICE_HEADER,
        "2.csv": "",
        "deep/no rows.csv": "",
    }.items():
        (inbox / name).write_text(text)
    file_system = FileSystem(spark, str(inbox))
    file_system._fs = Mock(wraps=file_system._fs)
    assert sorted(file_system.empty_files(str(inbox))) == ["2.csv", "deep/no rows.csv"]
    file_system._fs.listFiles.assert_not_called()


def test_replay_reads_multiple_uploads_per_task_and_restores_config(spark, target):
    cores = spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    partition_counts = []
    uploads_df = create_input_df(
        spark, "staged_files", [(n, "a.csv", PRICE_HEADER) for n in range(64 * cores)]
    )

    def process_batch(draft, batch_df):
        partition_counts.append(batch_df.rdd.getNumPartitions())
        draft.append("seen", batch_df.select("file_id"))

    replay_uploads(uploads_df, target, "uploads", process_batch, waves=1)
    assert target.read("seen").count() == 64 * cores
    assert max(partition_counts) <= cores + 1
    assert spark.conf.getAll == original_conf
