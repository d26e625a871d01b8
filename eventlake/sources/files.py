"""Landing folders: bounded text and CSV reads, and watching a folder for new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import ordering as O


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of bounded text files."""
    return spark.read.text(path)


def read_csv_table(spark: SparkSession, path: str, schema: str, sep: str = ",", stream: bool = False,
                   mode: str = "FAILFAST") -> DataFrame:
    """Typed scan of headerless CSV, bounded or streaming; a bad row fails the job by default."""
    r = spark.readStream if stream else spark.read
    return r.schema(schema).option("sep", sep).option("header", "false").option("mode", mode).csv(path)


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``(path, line_no, line)`` from the columns of ``split_lines``, with numbers from 1 in each file.

    A large file is read in blocks by many tasks. The lines of each block are counted, and
    the sum of the blocks before it gives a block its first number.
    """
    # In a partition, lines come in the order of their file.
    d = O.running(lines.withColumn("_place", F.monotonically_increasing_id()), ["path"], ["_place"],
                  {"_no": ("count", F.lit(1))}, chunk="block")
    return d.select("path", F.col("_no").cast("int").alias("line_no"), "line")


def split_lines(texts: DataFrame) -> DataFrame:
    """Lines with ``path`` and ``block``, the place in the file where the part read by one task starts."""
    return texts.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                        F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of bounded text files with its file and line number. Only ``\\n`` ends a line."""
    return numbered_lines(split_lines(spark.read.text(path, lineSep="\n")))


def watch_directory(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream of the lines of every new file in a folder, each file read once.

    The file source records every file it has read in the query checkpoint, so
    after a restart files already seen are not read again, and edits to them
    are ignored. A batch always holds whole files, so ``numbered_lines`` can number
    its lines; ``streaming.jobs.watch_lines`` does so.
    """
    r = spark.readStream
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return split_lines(r.text(path, lineSep="\n"))
