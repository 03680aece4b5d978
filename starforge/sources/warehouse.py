"""Warehouse tables in the Spark catalog, each write landing in a new folder.

Parquet tables cannot be updated in place, and Spark will not overwrite a table it is
reading. So every replacement of a table is written to a fresh version folder and the
catalog entry is then pointed at it (``ALTER TABLE ... SET LOCATION``). The switch is the
commit: a job that dies mid-write leaves the previous version in place, and readers of
the old version are never disturbed. It also cuts lineage between yearly loads.

Each finished load step is appended to a log together with the location of every
table at that moment. Opening a warehouse on an existing folder re-registers the tables
at the locations of the last logged step, so a load stopped by a lost driver resumes in
a new session from its last finished step; versions written after it are ignored.

One writer per warehouse is assumed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.plans.model import WAREHOUSE_DDL

LOG_DDL = "batch_year int, step string, seq bigint, locations map<string,string>"


class Warehouse:
    """A set of named tables under ``root``, registered in catalog database ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None,
                 ddl: dict[str, str] | None = None, partitioned: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"warehouse_{uuid.uuid4().hex[:10]}"
        self.ddl = dict(ddl or WAREHOUSE_DDL)
        self.partitioned = dict(partitioned or {})
        self._schemas: dict[str, T.StructType] = {}
        self._locations: dict[str, str] = {}
        self._partitions: dict[tuple[str, int], str] = {}
        self._written: list[str] = []
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'")
        self._attach()

    # ---- catalog ------------------------------------------------------------------------

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _full_ddl(self, name: str) -> str:
        if name in self.partitioned:
            return f"{self.ddl[name]}, {self.partitioned[name]} int"
        return self.ddl[name]

    def schema(self, name: str) -> T.StructType:
        if name not in self._schemas:
            self._schemas[name] = self.spark.createDataFrame([], self._full_ddl(name)).schema
        return self._schemas[name]

    def _empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schema(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def ensure_tables(self, names: list[str] | None = None) -> list[str]:
        """Create whichever tables are missing (empty, with their schema); safe to repeat."""
        created = []
        for name in names or list(self.ddl):
            if self.exists(name):
                continue
            part = f" PARTITIONED BY ({self.partitioned[name]})" if name in self.partitioned else ""
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({self._full_ddl(name)}) USING parquet{part}")
            created.append(name)
        return created

    def _new_location(self, name: str) -> str:
        location = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
        self._written.append(location)
        return location

    # ---- reads ---------------------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def rows(self, name: str) -> int:
        return self.table(name).count()

    # ---- writes --------------------------------------------------------------------------

    def replace(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the table's new content (new version folder, then switch)."""
        self.ensure_tables([name])
        location = self._new_location(name)
        cols = [f.name for f in self.schema(name).fields]
        df.select(*[F.col(c).cast(self.schema(name)[c].dataType) for c in cols]).write.mode(
            "errorifexists").parquet(location)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.qualified(name))
        self._locations[name] = location

    def kept(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written once under the warehouse's folder, outside the catalog; goes with the old versions."""
        location = self._new_location(name)
        df.write.parquet(location)
        return self.spark.read.schema(df.schema).parquet(location)

    def append(self, name: str, df: DataFrame) -> None:
        """Add the rows of ``df`` to the table's current version."""
        self.ensure_tables([name])
        cols = [f.name for f in self.schema(name).fields]
        df.select(*[F.col(c).cast(self.schema(name)[c].dataType) for c in cols]).write.mode(
            "append").parquet(self.location(name))
        self.spark.catalog.refreshTable(self.qualified(name))

    def location(self, name: str) -> str:
        """Folder of the table's current version."""
        if name not in self._locations:
            self._locations[name] = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where(
                "col_name = 'Location'").first()["data_type"]
        return self._locations[name]

    def drop_old_versions(self) -> list[str]:
        """Delete the table versions that this object wrote and that have been replaced since.

        The versions of the last logged step stay, as a restart begins from them. DataFrames
        made from an older version can't be read afterwards, so call this between loads.
        """
        logged = max(self._log(), key=lambda r: r["seq"], default=None)
        used = {*self._locations.values(), *self._partitions.values(), *((logged["locations"] or {}).values() if logged else ())}
        old = [location for location in self._written if location not in used]
        for location in old:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._written = [location for location in self._written if location in used]
        return old

    def truncate(self, name: str) -> None:
        """Empty a table, keeping its schema."""
        if name not in self.partitioned:
            self.replace(name, self._empty(name))
        for table, value in list(self._partitions):
            if table == name:
                self.replace_partition(name, self._empty(name), value)

    def truncate_all(self) -> None:
        for name in self.ddl:
            if self.exists(name):
                self.truncate(name)

    def replace_partition(self, name: str, df: DataFrame, value: int) -> None:
        """Make ``df`` the whole content of partition ``value``, also when it has no rows
        (new folder, then switch); other partitions stay as they are."""
        self.ensure_tables([name])
        location = self._new_location(name)
        cols = [f for f in self.schema(name).fields if f.name != self.partitioned[name]]
        df.select(*[F.col(f.name).cast(f.dataType) for f in cols]).write.parquet(location)
        self._point_partition(name, value, location)

    def _point_partition(self, name: str, value: int, location: str) -> None:
        partition = f"PARTITION ({self.partitioned[name]} = {value})"
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {partition} LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} {partition} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.qualified(name))
        self._partitions[name, value] = location

    # ---- load log ------------------------------------------------------------------------

    def log_step(self, batch_year: int, step: str) -> None:
        """Record that ``step`` of a yearly load finished, with every table's location
        (appended, never rewritten)."""
        locations = {name: self.location(name) for name in self.ddl if self.exists(name)}
        locations |= {f"{name}/{value}": location for (name, value), location in self._partitions.items()}
        row = self.spark.createDataFrame([(batch_year, step, time.time_ns(), locations)], LOG_DDL)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_load_log")

    def _log(self) -> list:
        """All log rows; the log is tiny (a row per year and step)."""
        try:
            return self.spark.read.schema(LOG_DDL).parquet(f"{self.root}/_load_log").collect()
        except Exception as err:  # no log yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise

    def finished_batches(self, step: str = "done") -> set[int]:
        """Years whose load reached ``step``."""
        return {r["batch_year"] for r in self._log() if r["step"] == step}

    def _attach(self) -> None:
        rows = self._log()
        if not rows:
            return
        last = max(rows, key=lambda r: r["seq"])
        for name, location in (last["locations"] or {}).items():
            if name not in self.ddl:
                continue
            if not self.exists(name):
                part = f" PARTITIONED BY ({self.partitioned[name]})" if name in self.partitioned else ""
                self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({self._full_ddl(name)}) USING parquet{part} "
                               f"LOCATION '{location}'")
            else:
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(self.qualified(name))
            self._locations[name] = location
        for key, location in (last["locations"] or {}).items():
            name, _, value = key.partition("/")
            if value and name in self.partitioned:
                self._point_partition(name, int(value), location)
