"""Incremental refinement: landing files -> raw, quarantine, bronze and silver tables.

Every stored table is fed by its own checkpointed Structured Streaming query
that processes what has landed and stops (``availableNow``), so a rerun picks
up only new landing files and a stop between runs loses or repeats nothing:

* raw        landing JSON -> drop rules -> source tag           (append, no state)
* quarantine raw stream -> rows breaking a warn rule           (append, no state)
* bronze     landing JSON -> drop rules -> shape -> per micro-batch: the earliest
             landing of each key in the batch, minus keys stored by earlier
             batches (``foreachBatch``; warn-rule counts observed on the write)
* silver     bronze stream -> enrichment -> fail rules          (append, no state)

Bronze reads the landing zone itself, with the landing file of every record,
so a micro-batch may hold many landing files and still keep the first landing
of each key: within a batch the smallest landing file wins (a two-phase
aggregate, so a hot key is collapsed map-side), across batches the keys of
earlier batches are excluded. Those keys are stored by buckets of their hash, so a
batch reads only the buckets that its own keys fall into. Files
enter batches oldest first, so earlier batches hold earlier landings. Each
batch writes its own ``batch=<id>`` folder with overwrite, so a retried batch
replaces rather than repeats its rows.
The landing schema is re-inferred from newly landed files before each run and
only ever gains columns; raw and quarantine carry the added columns, bronze and
silver have fixed columns so their dedup state is unaffected.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from moodline import config, schemas
from moodline.config import Rule
from moodline.operators import quality, refine
from moodline.session import use_utc
from moodline.sources import landing
from moodline.sources.storage import append_table, read_stored, stream_table
from moodline.streaming.generations import Generations

log = logging.getLogger(__name__)

KEY_BUCKETS = 32


@dataclass(frozen=True)
class Feed:
    """What differs between the post and the candle refinement."""

    name: str
    landing_schema: StructType
    hints: dict
    keys: tuple[str, ...]
    to_raw: Callable[[DataFrame], DataFrame]
    to_bronze_shape: Callable[[DataFrame], DataFrame]
    bronze_schema: StructType
    warn_rules: Sequence[Rule]
    to_silver: Callable[[DataFrame], DataFrame]
    silver_schema: StructType
    quarantine: Callable[[DataFrame], DataFrame]
    raw_table: str
    bronze_table: str
    quarantine_table: str
    silver_table: str


def posts_feed(classifier: refine.Classifier | None = None) -> Feed:
    return Feed(
        name="posts",
        landing_schema=schemas.LANDED_POST,
        hints=config.POSTS_HINTS,
        keys=("post_id",),
        to_raw=refine.raw_posts,
        to_bronze_shape=refine.shape_posts,
        bronze_schema=schemas.BRONZE_POSTS,
        warn_rules=config.BRONZE_POSTS_RULES,
        to_silver=lambda bronze: refine.silver_posts(bronze, classifier),
        silver_schema=schemas.SILVER_POSTS,
        quarantine=quality.quarantine_posts,
        raw_table="raw_posts",
        bronze_table="bronze_posts",
        quarantine_table="posts_quarantine",
        silver_table="silver_posts",
    )


def prices_feed() -> Feed:
    return Feed(
        name="prices",
        landing_schema=schemas.LANDED_CANDLE,
        hints=config.PRICES_HINTS,
        keys=("symbol", "timestamp"),
        to_raw=refine.raw_prices,
        to_bronze_shape=refine.shape_prices,
        bronze_schema=schemas.BRONZE_PRICES,
        warn_rules=config.BRONZE_PRICES_RULES,
        to_silver=refine.silver_prices,
        silver_schema=schemas.SILVER_PRICES,
        quarantine=quality.quarantine_prices,
        raw_table="raw_prices",
        bronze_table="bronze_prices",
        quarantine_table="prices_quarantine",
        silver_table="silver_prices",
    )


@dataclass
class Layout:
    """Folders of one deployment: stored tables, checkpoints and persisted schemas."""

    root: str
    tables: dict = field(default_factory=dict)

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def schema_file(self, feed: str) -> str:
        return f"{self.root}/schemas/{feed}"


def _has_files(spark: SparkSession, path: str) -> bool:
    """Whether a stored table folder exists yet (checked through Hadoop's file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def key_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)).cast("int")


class Refinery:
    """Runs the incremental refinement of one feed from a landing root into a layout."""

    def __init__(self, spark: SparkSession, feed: Feed, landing_root: str, layout: Layout) -> None:
        self.spark = spark
        self.feed = feed
        self.landing_root = landing_root
        self.layout = layout
        self.warn_counts: dict[str, int] = {}

    def _run(self, writer) -> None:
        query = writer.start()
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))

    def stored_keys(self) -> Generations:
        """Keys of all bronze rows so far, by hash bucket."""
        fields = [self.feed.bronze_schema[k] for k in self.feed.keys]
        schema = StructType([*fields, StructField("bucket", IntegerType())])
        return Generations(self.spark, self.layout.table(f"{self.feed.bronze_table}_keys"), schema, "bucket")

    def raw_schema(self, landing_schema: StructType) -> StructType:
        empty = self.spark.createDataFrame([], landing_schema)
        return self.feed.to_raw(empty).schema

    def run(self) -> dict[str, int]:
        """Process every landing file not yet seen; returns the warn-rule counts of this run."""
        use_utc(self.spark)
        f, lay = self.feed, self.layout
        schema = landing.evolve_landing_schema(
            self.spark, self.landing_root, lay.schema_file(f.name), f.hints, base=f.landing_schema
        )
        raw_schema = self.raw_schema(schema)

        # raw: stateless, order does not matter, so whole backlogs go in one batch.
        raw = f.to_raw(landing.read_landing(self.spark, self.landing_root, schema))
        self._run(append_table(raw, lay.table(f.raw_table), lay.checkpoint(f.raw_table)))

        # quarantine: a copy of raw rows that break a warn rule.
        raw_stream = stream_table(self.spark, lay.table(f.raw_table), raw_schema)
        self._run(
            append_table(f.quarantine(raw_stream), lay.table(f.quarantine_table), lay.checkpoint(f.quarantine_table))
        )

        # bronze: earliest landing per key, never a key stored by an earlier batch.
        landed = landing.with_landing_file(landing.read_landing(self.spark, self.landing_root, schema))
        shaped = f.to_bronze_shape(f.to_raw(landed, keep=("landing_file",)), keep=("landing_file",))
        bronze_path = lay.table(f.bronze_table)
        self.warn_counts = {}

        stored = self.stored_keys()

        def write_bronze(batch: DataFrame, batch_id: int) -> None:
            fresh = landed_first = refine.earliest_landing(batch, list(f.keys)).withColumn("bucket", key_bucket(f.keys)).persist()
            stored.compact(batch_id)
            if stored.live(batch_id):
                touched = [r[0] for r in fresh.select("bucket").distinct().collect()]  # at most KEY_BUCKETS numbers
                before = stored.read(batch_id).filter(F.col("bucket").isin(touched))
                fresh = fresh.join(before, ["bucket", *f.keys], "left_anti")
            stored.put(fresh, batch_id)
            fresh = fresh.select(*f.bronze_schema.names)
            observed, obs = quality.expect_warn(fresh, f.warn_rules, f"{f.bronze_table}_{batch_id}")
            observed.write.mode("overwrite").parquet(f"{bronze_path}/batch={batch_id}")
            for k, v in obs.get.items():
                self.warn_counts[k] = self.warn_counts.get(k, 0) + (v or 0)
            landed_first.unpersist()

        writer = (
            shaped.writeStream.foreachBatch(write_bronze)
            .option("checkpointLocation", lay.checkpoint(f.bronze_table))
            .trigger(availableNow=True)
        )
        self._run(writer)
        log.warning("warn-rule violations on new %s rows: %s", f.bronze_table, self.warn_counts)

        # silver: enrichment behind the fail rules; a failing micro-batch commits nothing.
        bronze_stream = (
            self.spark.readStream.schema(f.bronze_schema)
            .option("recursiveFileLookup", "true")
            .parquet(lay.table(f.bronze_table))
        )
        self._run(append_table(f.to_silver(bronze_stream), lay.table(f.silver_table), lay.checkpoint(f.silver_table)))
        return self.warn_counts

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        return read_stored(self.spark, self.layout.table(table), schema)

    def raw(self) -> DataFrame:
        known, *_ = landing.load_schema(self.spark, self.layout.schema_file(self.feed.name))
        return self.read(self.feed.raw_table, self.raw_schema(known) if known else None)

    def quarantined(self) -> DataFrame:
        known, *_ = landing.load_schema(self.spark, self.layout.schema_file(self.feed.name))
        return self.read(self.feed.quarantine_table, self.raw_schema(known) if known else None)

    def bronze(self) -> DataFrame:
        return self.read(self.feed.bronze_table).select(*self.feed.bronze_schema.names)

    def silver(self) -> DataFrame:
        return self.read(self.feed.silver_table, self.feed.silver_schema)
