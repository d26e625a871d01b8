"""Handing rows to external writers in groups, and search-index bulk requests."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


class GroupWriter:
    """An external writer's lifecycle: ``open`` once per partition, ``write`` per group, ``close``."""

    def open(self, partition_id: int) -> None:
        pass

    def write(self, group_no: int, rows: list[Row]) -> None:
        raise NotImplementedError

    def close(self, error: BaseException | None) -> None:
        pass


def deliver_in_groups(df: DataFrame, make_writer: Callable[[], GroupWriter], size: int = 10) -> None:
    """Hand every row to a writer in groups of ``size``; the last group of a partition is flushed too.

    Groups are numbered within their partition, so a writer can make delivery
    idempotent by ``(partition, group_no)``. When a task fails, Spark reruns
    the partition from its source and the open group is rebuilt and delivered
    again (at least once), which is how a half-filled buffer is recovered.
    """
    def run(rows: Iterable[Row]) -> None:
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        w = make_writer()
        w.open(pid)
        buf, group, err = [], 0, None
        try:
            for r in rows:
                buf.append(r)
                if len(buf) == size:
                    w.write(group, buf)
                    buf, group = [], group + 1
            if buf:
                w.write(group, buf)
        except BaseException as e:
            err = e
            raise
        finally:
            w.close(err)

    df.foreachPartition(run)


def bulk_actions(docs: DataFrame, index: str, fields: list[str], id_col: str | None = None,
                 bulk: int = 1000) -> DataFrame:
    """Bulk-request lines for a search index: one action and one source line per document.

    Without ``id_col`` the action names no document id, so every row is a new
    document. Documents are numbered within their partition and cut into
    requests of at most ``bulk`` actions (``bulk_no``).
    """
    meta = F.struct(F.lit(index).alias("_index"), *([F.col(id_col).cast("string").alias("_id")] if id_col else []))
    action = F.to_json(F.struct(meta.alias("index")))
    source = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    pos = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    return docs.select(F.spark_partition_id().alias("partition"),
                       F.floor(pos / bulk).cast("bigint").alias("bulk_no"),
                       action.alias("action"), source.alias("source"))
