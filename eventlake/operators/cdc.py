"""Change-data-capture transforms over change envelopes.

An envelope has ``topic`` (``<server>.<db>.<table>``), ``op`` (``r`` snapshot
read, ``c`` create, ``u`` update, ``d`` delete), ``ts_ms``, ``before``/``after``
row images and ``source`` with the log position ``(file, pos, row)``. Snapshot
rows have an empty file and position 0, so ordering by the position struct
puts the snapshot first. Every operator is a column expression or a grouped
aggregate: nothing here needs a key's changes in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators import ordering as O

OP_NAMES = {"r": "read", "c": "create", "u": "update", "d": "delete"}


def position() -> Column:
    """Log position, snapshot rows first."""
    return F.struct(F.col("source.file").alias("file"), F.col("source.pos").alias("pos"),
                    F.col("source.row").alias("row"))


def image_id() -> Column:
    return F.coalesce(F.col("after.id"), F.col("before.id"))


def distinct_envelopes(changes: DataFrame) -> DataFrame:
    """Envelopes identical in every column count once (redelivery after a restart)."""
    return changes.dropDuplicates()


def read_changes(changes: DataFrame, databases: Sequence[str], tables: Sequence[str]) -> DataFrame:
    """Change events limited to the listed databases and ``db.table`` names (exact match)."""
    qualified = F.concat_ws(".", F.col("source.db"), F.col("source.table"))
    return changes.filter(F.col("source.db").isin(*databases) & qualified.isin(*tables))


def of_table(changes: DataFrame, db: str, table: str) -> DataFrame:
    return changes.filter((F.col("source.db") == db) & (F.col("source.table") == table))


def changes_from_time(changes: DataFrame, start_ms: int) -> DataFrame:
    """Log changes (not the snapshot) captured at or after ``start_ms``."""
    return changes.filter(F.col("op").isin("c", "u", "d") & (F.col("source.ts_ms") >= start_ms))


def changes_from_position(changes: DataFrame, file: str, pos: int) -> DataFrame:
    """Log changes at or after a stored log position (how a stopped publisher resumes)."""
    p = F.struct(F.lit(file).alias("file"), F.lit(pos).cast("bigint").alias("pos"))
    here = F.struct(F.col("source.file").alias("file"), F.col("source.pos").alias("pos"))
    return changes.filter(F.col("op").isin("c", "u", "d") & (here >= p))


def to_retractions(changes: DataFrame, row_fields: Sequence[str]) -> DataFrame:
    """``add = true`` rows for after images and ``add = false`` rows for before images.

    Creates and snapshot reads add, deletes retract, an update does both.
    """
    def img(c: str, add: bool) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct(F.lit(add).alias("add"), F.col(c).alias("img")))

    imgs = F.filter(F.array(img("before", False), img("after", True)), lambda x: x.isNotNull())
    d = changes.select(position().alias("p"), F.explode(imgs).alias("x"))
    return d.select("p.file", "p.pos", "p.row", "x.add", *[F.col(f"x.img.{f}").alias(f) for f in row_fields])


def current_table(changes: DataFrame, row_fields: Sequence[str]) -> DataFrame:
    """The keyed table the change log describes: the last change per id decides, deletes remove.

    ``max_by`` over the log position is a partial aggregate, so a frequently
    changed id costs one row per partition before the shuffle. A change without an
    id takes no part; one that lacks its after image removes the row, unless another
    at the same position has one.
    """
    here = F.struct(position().alias("p"), F.col("after").isNotNull().alias("whole"))
    last = F.max_by(F.struct(F.col("op"), F.col("after").alias("img")), here)
    g = changes.filter(image_id().isNotNull()).groupBy(image_id().alias("_id")).agg(last.alias("_last"))
    return g.filter((F.col("_last.op") != "d") & F.col("_last.img").isNotNull()).select(*[F.col(f"_last.img.{f}").alias(f) for f in row_fields])


def flatten_changes(changes: DataFrame) -> DataFrame:
    """Operation name, row data as JSON, database and table (from the topic name) per envelope.

    A delete has no after image, so its data is the before image.
    """
    parts = F.split(F.col("topic"), r"\.")
    names = F.create_map(*[F.lit(x) for kv in OP_NAMES.items() for x in kv])
    name = F.element_at(names, F.col("op"))
    img = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return changes.select(
        F.get(parts, 1).alias("database"), F.get(parts, 2).alias("table_name"),
        img["id"].alias("id"), position().alias("p"), name.alias("operation"),
        F.to_json(img, {"ignoreNullFields": "false"}).alias("data"))


def history_rows(changes: DataFrame, time_fields: Sequence[str], end_field: str = "update_time",
                 open_end: str = "9999-12-31 00:00:00") -> DataFrame:
    """History images for a slowly changing table, as JSON.

    An update gives its before image (``image`` 0) and after image (1); a
    create or snapshot read its after image; a delete nothing. An envelope
    missing an image gives only the images it has. Epoch-ms
    ``time_fields`` become UTC ``yyyy-MM-dd HH:mm:ss`` text (null stays null),
    and every after image's ``end_field`` is ``open_end``.
    """
    def render(img: str, is_after: bool) -> Column:
        fields = []
        for f in changes.schema[img].dataType.fieldNames():
            c = F.col(f"{img}.{f}")
            if is_after and f == end_field:
                c = F.lit(open_end)
            elif f in time_fields:
                c = F.date_format(F.timestamp_millis(c), "yyyy-MM-dd HH:mm:ss")
            fields.append(c.alias(f))
        return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

    before = F.when((F.col("op") == "u") & F.col("before").isNotNull(),
                    F.struct(F.col("before.id").alias("id"), F.lit(0).alias("image"),
                             render("before", False).alias("value")))
    after = F.when(F.col("op").isin("r", "c", "u") & F.col("after").isNotNull(),
                   F.struct(F.col("after.id").alias("id"), F.lit(1).alias("image"),
                            render("after", True).alias("value")))
    imgs = F.filter(F.array(before, after), lambda x: x.isNotNull())
    return changes.select(position().alias("p"), F.explode(imgs).alias("x"))


#: Bytes of change log that one task reads for an id.
LOG_CHUNK = 64 << 20


def steps(changes: DataFrame) -> DataFrame:
    """One row for each id and log position: what the change did to the id's row.

    ``id``; ``p``, the position; ``img``, the row's new content, null if the change leaves
    none; ``at_ms``, its time; and ``versions``, 1 if it starts a version of the row, else
    0. Copies of one change count once, and an image that one lacks is taken from another.
    A change without an id takes no part.
    """
    starts = F.when(F.col("op") != "d", F.col("after"))
    one = (changes.select(image_id().alias("id"), position().alias("p"), starts.alias("img"), F.col("source.ts_ms").alias("at_ms"))
           .filter(F.col("id").isNotNull()).groupBy("id", "p").agg(F.max("img").alias("img"), F.max("at_ms").alias("at_ms")))
    return one.withColumn("versions", F.col("img").isNotNull().cast("int"))


def ended_versions(steps: DataFrame) -> DataFrame:
    """Versions that a later change of their id ended: ``id``, ``version`` from 1, ``img``, ``from_ms``, ``to_ms``.

    Each change looks back at the one before it, in chunks of the log, so an id that
    changes all the time is spread over many tasks.
    """
    chunk = F.struct(F.col("p.file").alias("file"), F.floor(F.col("p.pos") / LOG_CHUNK).alias("part"))
    d = O.running(steps.withColumn(O.CHUNK, chunk), ["id"], ["p"], {
        "version": ("sum", F.col("versions")), "_last": ("last", F.struct("img", "at_ms"))}, exclusive=True)
    return d.filter(F.col("_last.img").isNotNull()).select(
        "id", F.col("version").cast("int").alias("version"), F.col("_last.img").alias("img"),
        F.col("_last.at_ms").alias("from_ms"), F.col("at_ms").alias("to_ms"))


def last_steps(steps: DataFrame) -> DataFrame:
    """The last step of each id, in the columns of ``steps``; ``versions`` counts all versions up to it.

    Put before later steps, it stands for all that it sums up.
    """
    last = F.max_by(F.struct("p", "img", "at_ms"), F.struct("p", F.col("img").isNotNull())).alias("last")
    return steps.groupBy("id").agg(last, F.sum("versions").cast("int").alias("versions")).select("id", "last.*", "versions")


def open_versions(last: DataFrame) -> DataFrame:
    """Versions that nothing has ended, from ``last_steps``, in the columns of ``ended_versions``."""
    return last.filter(F.col("img").isNotNull()).select(
        "id", F.col("versions").alias("version"), "img", F.col("at_ms").alias("from_ms"), F.lit(None).cast("bigint").alias("to_ms"))
