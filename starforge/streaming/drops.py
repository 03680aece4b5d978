"""Yearly drops as a stream, each applied once by a ``foreachBatch`` sink.

A drop may hold any number of files. Once all have landed, a small announcement follows
(``land_drop``); the stream reads the announcements and the sink then reads the whole drop.
It applies the drop (a type 2 merge, or a staging append), writes the result to a folder
named for the drop, and only then appends the drop to a progress log. After a restart the
checkpoint skips delivered announcements, and the log skips a drop whose result was written
before the stop, so no drop is applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starforge.operators.scd import classify, scd2_merge
from starforge.plans import batches
from starforge.plans.histories import apply_feed_drop
from starforge.plans.model import COST_FEED_SCHEMA, HOSPITAL, WAGE_FEED_SCHEMA, DimensionSpec
from starforge.sources.warehouse import Warehouse

READY_DDL = "file_year int"
PROGRESS_DDL = "drop_year int, path string"


class DropProgress:
    """Append-only log of applied drops under ``root``: (drop_year, result folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/_progress"

    def applied(self) -> dict[int, str]:
        try:
            rows = self.spark.read.schema(PROGRESS_DDL).parquet(self.path).collect()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return {}
            raise
        return {r["drop_year"]: r["path"] for r in rows}

    def record(self, year: int, path: str) -> None:
        self.spark.createDataFrame([(year, path)], PROGRESS_DDL).coalesce(1).write.mode(
            "append").parquet(self.path)


def land_drop(lines: DataFrame, landing: str, year: int) -> None:
    """Write one yearly drop, in as many files as it has partitions, then announce it.

    The stream follows the announcements, so it never sees half a drop. A drop that was
    interrupted while landing can simply be landed again.
    """
    lines.write.mode("overwrite").parquet(_drop_folder(landing, year))
    lines.sparkSession.createDataFrame([(year,)], READY_DDL).coalesce(1).write.mode("append").parquet(_ready_folder(landing))


def _drop_folder(landing: str, year: int) -> str:
    return f"{landing.rstrip('/')}/drops/{year}"


def _ready_folder(landing: str) -> str:
    return f"{landing.rstrip('/')}/ready"


def _years(batch: DataFrame) -> list[int]:
    # A micro-batch holds one or a few drops; the distinct years are a handful of values.
    return sorted(r["file_year"] for r in batch.select("file_year").distinct().collect()
                  if r["file_year"] is not None)


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def upsert_dimension_stream(spark: SparkSession, landing: str, root: str,
                            spec: DimensionSpec = HOSPITAL,
                            build_batch: Callable[[DataFrame], DataFrame] | None = None,
                            schema: T.StructType = COST_FEED_SCHEMA) -> DataFrame:
    """Keep a type 2 dimension current from yearly cost drops landing under ``landing``.

    Each drop is cleaned and reduced as one batch's dimension rows, merged with
    ``as_of`` = 31 December of its year into the latest result, and written to
    ``root/versions/drop=YEAR``. Runs until all announced drops (``land_drop``) are applied;
    run it again (same ``root``) to pick up later ones. A drop older than the newest applied
    one stops the stream with an error. Returns the dimension after the last drop.
    """
    build_batch = build_batch or (lambda lines: batches.dim_hospital_rows(batches.clean_cost_lines(lines)))
    progress = DropProgress(spark, root)
    stream = spark.readStream.schema(READY_DDL).parquet(_ready_folder(landing))

    def sink(batch: DataFrame, batch_id: int) -> None:
        done = progress.applied()
        for year in _years(batch):
            if year in done:
                continue
            latest = max(done) if done else None
            if latest is not None and year < latest:
                raise ValueError(f"the drop of {year} landed after that of {latest} was applied; versions would overlap")
            stored = (spark.read.parquet(done[latest]) if latest is not None
                      else spark.createDataFrame([], _empty_schema(spark, spec)))
            lines = batches.spread(spark.read.schema(schema).parquet(_drop_folder(landing, year)))
            # Stored, as the merge reads it several times; the drop is cleaned once.
            changes = f"{root.rstrip('/')}/changes/drop={year}"
            report = classify(stored, build_batch(lines), spec)
            report.write.mode("overwrite").parquet(changes)
            report = spark.read.schema(report.schema).parquet(changes)
            merged, _ = scd2_merge(stored, report, spec, f"{year}-12-31", report=report)
            path = f"{root.rstrip('/')}/versions/drop={year}"
            merged.write.mode("overwrite").parquet(path)
            progress.record(year, path)
            done[year] = path

    _run(stream, sink, f"{root.rstrip('/')}/_checkpoint")
    done = progress.applied()
    if not done:
        return spark.createDataFrame([], _empty_schema(spark, spec))
    return spark.read.parquet(done[max(done)])


def _empty_schema(spark: SparkSession, spec: DimensionSpec) -> T.StructType:
    from starforge.plans.model import WAREHOUSE_DDL

    return spark.createDataFrame([], WAREHOUSE_DDL[spec.name]).schema


def append_staging_stream(spark: SparkSession, landing: str, root: str,
                          build_rows: Callable[[DataFrame], DataFrame] | None = None,
                          schema: T.StructType = WAGE_FEED_SCHEMA) -> DataFrame:
    """Append each wage drop's cleaned staging rows once to ``root/staging``.

    A drop's rows go to their own partition folder, written in overwrite mode, so a
    replayed micro-batch replaces rather than duplicates them. Drops may land in any order.
    Returns all staged rows.
    """
    read = batches.wage_lines_before_fill if build_rows is None else lambda lines: lines
    build_rows = build_rows or (lambda numbers: batches.stage_demographic_rows(batches.fill_wages(numbers)))
    progress = DropProgress(spark, root)
    stream = spark.readStream.schema(READY_DDL).parquet(_ready_folder(landing))
    staging = f"{root.rstrip('/')}/staging"

    def sink(batch: DataFrame, batch_id: int) -> None:
        done = progress.applied()
        for year in _years(batch):
            if year in done:
                continue
            path = f"{staging}/drop_year={year}"
            # Kept, as the medians and the rows both come from them; the drop is read once.
            lines = read(batches.spread(spark.read.schema(schema).parquet(_drop_folder(landing, year)))).persist()
            try:
                build_rows(lines).write.mode("overwrite").parquet(path)
            finally:
                lines.unpersist()
            progress.record(year, path)

    _run(stream, sink, f"{root.rstrip('/')}/_checkpoint")
    done = progress.applied()
    if not done:
        return None
    return spark.read.parquet(*done.values())


def keep_histories_stream(wh: Warehouse, landing: str, feed: str) -> None:
    """Apply the drops of one feed (``cost`` or ``wage``) that land under ``landing``, in any order.

    ``wh`` comes from ``open_histories``. After each drop its dimensions are written as all drops
    so far give them in year order. Drops are taken one by one as they were announced; a drop
    that the warehouse's log holds as finished is skipped after a restart.
    """
    schema = {"cost": COST_FEED_SCHEMA, "wage": WAGE_FEED_SCHEMA}[feed]
    stream = wh.spark.readStream.schema(READY_DDL).option("maxFilesPerTrigger", 1).parquet(_ready_folder(landing))

    def sink(batch: DataFrame, batch_id: int) -> None:
        for year in _years(batch):
            if year not in wh.finished_batches(feed):
                apply_feed_drop(wh, feed, year, wh.spark.read.schema(schema).parquet(_drop_folder(landing, year)))

    _run(stream, sink, f"{wh.root}/_stream-{feed}")
