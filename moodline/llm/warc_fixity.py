"""Fixity audit of WARC replicas by Merkle trees.

Records are hashed where they lie. Hashes of the records in one range of offsets make a
leaf, sixteen neighbouring nodes a parent, and so on up to a root for each file and one
for the replica. Replicas with equal roots are equal. Otherwise only the children of
differing nodes are compared, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.session import run_folder
from moodline.sources.storage import materialize

#: Start of the version line of every record, whatever its minor version.
VERSION = "WARC/1."
RECORD_END = "\r\n\r\n"
RANGE_BYTES = 1 << 16
FAN_OUT = 16
FILE_GROUPS = 1_024


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all WARC files in a folder, plain or compressed: ``file``, ``offset``, ``length``, ``record_id``, ``digest``.

    Offsets count uncompressed bytes. Files are cut wherever a record may start, so a
    payload that quotes another record reads as several; every byte belongs to one.
    """
    value = F.col("value")
    lines = spark.read.option("lineSep", RECORD_END + VERSION).text(folder)
    # The first record of a file still has its version line, the last one its end.
    first = value.startswith(VERSION)
    body = F.when(first, F.expr(f"substring(value, {len(VERSION) + 1})")).otherwise(value)
    closed = value.endswith(RECORD_END)
    raw = lines.select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"),
        F.octet_length(body).cast("bigint").alias("length"),
        F.nullif(F.regexp_extract(F.substring_index("value", RECORD_END, 1), r"(?i)WARC-Record-ID:\s*(\S+)", 1), F.lit("")).alias("record_id"),
        F.sha2(body, 256).alias("digest"),
        F.when(closed, F.sha2(F.left(body, F.length(body) - len(RECORD_END)), 256)).alias("closed"),
    )
    # Parts of a file are summed up first, so that each task orders the records of its parts only.
    frame = len(VERSION + RECORD_END)
    parts = Window.partitionBy("file").orderBy("part")
    starts = raw.groupBy("file", "part").agg(F.sum(F.col("length") + frame).alias("bytes")).select(
        "file",
        "part",
        F.coalesce(F.sum("bytes").over(parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
        F.lead("part").over(parts).isNull().alias("final"),
    )
    order = Window.partitionBy("file", "part").orderBy("place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    last = F.col("final") & F.lead("place").over(order).isNull() & F.col("closed").isNotNull()
    return raw.join(starts, ["file", "part"]).select(
        "file",
        (F.col("start") + F.coalesce(F.sum(F.col("length") + frame).over(before), F.lit(0))).alias("offset"),
        (F.col("length") + F.when(last, len(VERSION)).otherwise(frame)).alias("length"),
        "record_id",
        F.when(last, F.col("closed")).otherwise(F.col("digest")).alias("digest"),
    )


def _parents(nodes: DataFrame, *keys: str) -> DataFrame:
    """Hash ordered children into their parent; a parent has a bounded number of them."""
    children = F.array_sort(F.collect_list(F.struct("at", "digest")))
    joined = F.concat_ws(",", F.transform(children, lambda c: F.concat_ws(":", c["at"].cast("string"), c["digest"])))
    return nodes.groupBy("replica", *keys).agg(F.sha2(joined, 256).alias("digest"))


def _differing(nodes: DataFrame, *keys: str) -> DataFrame:
    """Keys of nodes that the two replicas do not share."""
    return nodes.groupBy(*keys).agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high")).filter("n < 2 OR low <> high").select(*keys)


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records on which two replicas differ: ``file``, ``record_id``, ``first_offset``, ``second_offset``, ``state``.

    The inputs are as ``read_records`` gives them. The state is ``changed`` (other content
    under the same id), ``moved`` (same content elsewhere), ``missing`` or ``extra`` (only in
    the first or second replica). Records without an id, or whose id comes twice in a
    file, are matched by their offset. Equal or empty replicas give no rows.
    """
    spark = first.sparkSession
    folder = run_folder(spark, "fixity")
    both = first.withColumn("replica", F.lit(1)).unionByName(second.withColumn("replica", F.lit(2)))
    records = materialize(both.withColumn("range", F.floor(F.col("offset") / RANGE_BYTES)), f"{folder}/records")
    levels = [materialize(_parents(records.withColumn("at", F.col("offset")), "file", "range"), f"{folder}/level0")]
    while levels[-1].agg(F.max("range")).first()[0]:
        parents = levels[-1].select("replica", "file", F.col("range").alias("at"), "digest", F.floor(F.col("range") / FAN_OUT).alias("range"))
        levels.append(materialize(_parents(parents, "file", "range"), f"{folder}/level{len(levels)}"))
    groups = levels[-1].select("replica", F.col("file").alias("at"), "digest", F.pmod(F.crc32("file"), F.lit(FILE_GROUPS)).alias("group"))
    roots = _parents(_parents(groups, "group").withColumnRenamed("group", "at"))
    if roots.count() == 2 and roots.select("digest").distinct().count() == 1:
        return _compare(records.limit(0))
    differing = _differing(levels[-1], "file", "range")
    for level in reversed(levels[:-1]):
        below = level.withColumn("parent", F.floor(F.col("range") / FAN_OUT))
        above = differing.withColumnRenamed("range", "parent")
        differing = _differing(below.join(above, ["file", "parent"], "left_semi"), "file", "range")
    return _compare(records.join(differing, ["file", "range"], "left_semi"))


def _compare(records: DataFrame) -> DataFrame:
    twice = F.count("*").over(Window.partitionBy("replica", "file", "record_id")) > 1
    name = F.when(F.col("record_id").isNull() | twice, F.concat(F.lit("@"), F.col("offset"))).otherwise(F.col("record_id"))
    sides = records.withColumn("name", name).groupBy("file", "name").agg(
        F.max("record_id").alias("record_id"),
        *(F.max(F.when(F.col("replica") == r, F.col(c))).alias(f"{side}_{c}") for r, side in ((1, "first"), (2, "second")) for c in ("offset", "digest")),
    )
    state = (
        F.when(F.col("second_digest").isNull(), "missing")
        .when(F.col("first_digest").isNull(), "extra")
        .when(F.col("first_digest") != F.col("second_digest"), "changed")
        .when(F.col("first_offset") != F.col("second_offset"), "moved")
    )
    return sides.withColumn("state", state).filter("state IS NOT NULL").select("file", "record_id", "first_offset", "second_offset", "state")
