"""Delivery files in a real folder tree, as the listing that the load reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zestline.session import new_run_dir


def landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` at any depth: ``path`` relative to ``root``, and ``content``.

    Spark's file source reads the files on the executors. It passes over empty
    files and over names that start with an underscore or a dot. Those are found
    through the file system: only their names reach the driver, and the hidden
    ones are copied under plain names to the shared folder and read from there.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    top = hadoop.Path(root)
    files = top.getFileSystem(conf)
    top = files.makeQualified(top)
    below = len(top.toString()) + 1
    copies = new_run_dir(spark, "hidden-files")
    passed_over: list[tuple[str, str | None]] = []
    found = files.listFiles(top, True)
    while found.hasNext():
        entry = found.next()
        path = entry.getPath().toString()[below:]
        if not entry.getLen():
            passed_over.append((path, None))
        elif any(part.startswith(("_", ".")) or part.endswith("._COPYING_") for part in path.split("/")):
            copy = hadoop.Path(f"{copies}/{len(passed_over)}")
            hadoop.FileUtil.copy(files, entry.getPath(), copy.getFileSystem(conf), copy, False, conf)
            passed_over.append((path, copy.getName()))
    seen = _contents(spark, root).select(F.substring("path", below + 1, 1 << 30).alias("path"), "content")
    if not passed_over:
        return seen
    others = spark.createDataFrame(passed_over, "path string, copy string")
    if any(copy for _, copy in passed_over):
        copied = _contents(spark, copies).select(F.substring_index("path", "/", -1).alias("copy"), "content")
        others = others.join(copied, "copy", "left")
    else:
        others = others.withColumn("content", F.lit(None).cast("binary"))
    others = others.select("path", F.coalesce("content", F.lit("").cast("binary")).alias("content"))
    return seen.join(others, "path", "left_anti").unionByName(others)


def _contents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
