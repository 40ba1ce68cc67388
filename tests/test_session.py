"""Test sessions configured after their SparkContext has started."""

from pyspark.sql import SparkSession

from chartloom.session import clone_session
from chartloom.sources.text_files import TextFiles
from tests.support import assert_rows


def test_reads_files_with_session_level_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = str(tmp_path / "checkpoints")
    partition_bytes_key = "spark.sql.files.maxPartitionBytes"
    # Mimic how SparkSession.builder applies its config when a session is already running.
    conf = {"spark.checkpoint.dir": checkpoint_dir, partition_bytes_key: "12345678"}
    session = SparkSession(spark.sparkContext, spark.newSession()._jsparkSession, conf)
    (tmp_path / "lines.txt").write_text("a\nb\n")

    lines_df = TextFiles(session, str(tmp_path / "lines.txt")).numbered_lines()
    assert_rows(lines_df.select("line_no", "line_text"), [(1, "a"), (2, "b")])
    assert clone_session(session).conf.get("spark.checkpoint.dir") == checkpoint_dir
    assert session.conf.get(partition_bytes_key) == conf[partition_bytes_key]
