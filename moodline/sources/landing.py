"""The landing zone: collector output as JSON Lines, read back incrementally.

Each landing "file" is a directory named ``<prefix>_<yyyyMMdd_HHmmss>.json``
holding JSON part files, so readers always look up files recursively. Landing
files are processed oldest first (by modification time, which follows the
landing time in the name since each run writes its own file).
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import DecimalType, DoubleType, LongType, StructField, StructType, _parse_datatype_string

log = logging.getLogger(__name__)


def landing_path(root: str, prefix: str, run_ts: dt.datetime) -> str:
    return f"{root.rstrip('/')}/{prefix}_{run_ts:%Y%m%d_%H%M%S}.json"


def land_json(df: DataFrame, root: str, prefix: str, run_ts: dt.datetime, skip_empty: bool = False) -> str | None:
    """Write a batch as JSON Lines to ``<root>/<prefix>_<run time>.json``.

    Only that path is replaced. With ``skip_empty`` an empty batch writes
    nothing and returns None. NULL fields are omitted from the records.
    """
    if skip_empty and df.isEmpty():
        log.warning("empty batch, nothing landed under %s", root)
        return None
    path = landing_path(root, prefix, run_ts)
    df.write.mode("overwrite").json(path)
    return path


def landing_file_name(path: Column) -> Column:
    """Landing file name (``..._yyyyMMdd_HHmmss.json``) of a part file's path."""
    return F.regexp_extract(path, r"([^/=]+\.json)/[^/]+$", 1)


def with_landing_file(df: DataFrame) -> DataFrame:
    """Add ``landing_file``: the landing file a record was read from."""
    return df.withColumn("landing_file", landing_file_name(F.col("_metadata.file_path")))


def apply_hints(schema: StructType, hints: dict[str, str]) -> StructType:
    """Replace the types of hinted fields; hinted fields missing from ``schema`` are added."""
    fields = []
    seen = set()
    for f in schema.fields:
        if f.name in hints:
            fields.append(StructField(f.name, _parse_datatype_string(hints[f.name]), True))
        else:
            fields.append(f)
        seen.add(f.name)
    for name, dtype in hints.items():
        if name not in seen:
            fields.append(StructField(name, _parse_datatype_string(dtype), True))
    return StructType(fields)


def _no_files(exc: AnalysisException) -> bool:
    """Whether a read failed only because there is nothing to read yet."""
    return exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def infer_schema(
    spark: SparkSession, root: str, hints: dict[str, str], modified_after: str | None = None
) -> StructType | None:
    """Schema inferred from the landing files (only those modified after
    ``modified_after`` when given), hinted fields overriding the inference.
    Every other number is a DOUBLE: whole numbers in the first files say nothing
    about later ones. Returns None when there is nothing to infer from."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    try:
        inferred = reader.json(root).schema
    except AnalysisException as exc:
        if not _no_files(exc):
            raise
        log.info("no landing files to infer from under %s", root)
        return None
    if not inferred.fields:
        return None
    numbers = [
        StructField(f.name, DoubleType() if isinstance(f.dataType, (LongType, DecimalType)) else f.dataType, True)
        for f in inferred.fields
    ]
    return apply_hints(StructType(numbers), hints)


def evolve_schema(known: StructType | None, inferred: StructType | None) -> StructType:
    """Add-only merge: known columns keep their types, new columns are appended."""
    if known is None:
        return inferred or StructType([])
    if inferred is None:
        return known
    names = {f.name for f in known.fields}
    return StructType(list(known.fields) + [f for f in inferred.fields if f.name not in names])


def load_schema(spark: SparkSession, schema_path: str) -> tuple[StructType | None, str | None, int]:
    """The newest persisted landing schema, the time it was inferred and its version (0: none yet)."""
    try:
        versions = spark.read.option("recursiveFileLookup", "true").text(schema_path).collect()
    except AnalysisException as exc:
        if not _no_files(exc):
            raise
        return None, None, 0
    if not versions:
        return None, None, 0
    doc = max((json.loads(r.value) for r in versions), key=lambda d: d["version"])
    return StructType.fromJson(doc["schema"]), doc["inferred_at"], doc["version"]


def save_schema(spark: SparkSession, schema_path: str, schema: StructType, inferred_at: str, version: int) -> None:
    """Store a schema as a new version beside the earlier ones, which a crash in between leaves intact."""
    doc = json.dumps({"schema": schema.jsonValue(), "inferred_at": inferred_at, "version": version})
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.text(f"{schema_path}/{version:06d}")


def evolve_landing_schema(
    spark: SparkSession, root: str, schema_path: str, hints: dict[str, str], base: StructType | None = None
) -> StructType:
    """Persist and return the landing schema, adding columns seen in files landed
    since the last inference (older rows read them as NULL). Types never change.
    ``base`` seeds the schema on the first run so fixed columns always exist."""
    known, inferred_at, version = load_schema(spark, schema_path)
    started = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
    inferred = infer_schema(spark, root, hints, inferred_at)
    if known is None and base is not None:
        known = apply_hints(base, hints)
    schema = evolve_schema(known, inferred)
    save_schema(spark, schema_path, schema, started, version + 1)
    return schema


def read_landing(spark: SparkSession, root: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Incremental JSON source over the landing zone: existing files first, then new ones.

    ``files_per_batch=1`` makes every micro-batch one landing file, in landing
    order; needed where the first landing of a key must win.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(root)


def schema_report(spark: SparkSession, root: str, schema_path: str, hints: dict[str, str], feed: str) -> DataFrame:
    """Columns of a landing zone: name, type after hints, and the first landing file
    (by name) where the column holds a value.

    The schema is the persisted, add-only landing schema, evolved over the files
    not yet inferred; first files come from one aggregate over all records.
    """
    schema = evolve_landing_schema(spark, root, schema_path, hints)
    records = with_landing_file(spark.read.schema(schema).option("recursiveFileLookup", "true").json(root))
    fields = [f for f in schema.fields if f.name not in ("landing_file", "record_source")]
    firsts = records.agg(
        *[F.min(F.when(F.col(f.name).isNotNull(), F.col("landing_file"))).alias(f.name) for f in fields]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(feed).alias("feed"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString().upper()).alias("data_type"),
                F.col(f"`{f.name}`").alias("first_file"),
            )
            for f in fields
        ]
    )
    return firsts.select(F.inline(rows))
