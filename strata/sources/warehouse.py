"""The layered warehouse: namespaces ``bronze``, ``silver``, ``gold`` (plus ``audit``,
``exports`` and ``reporting``) whose tables are Parquet folders under one root.

Several warehouses can share a catalog when each has a name, which then begins the names
of its namespaces.  A table that belongs to another root is never read or replaced.

Every replacement writes a complete new version folder and only then repoints
the catalog entry at it, so a failed or interrupted write never leaves a
half-written table behind: readers see either the previous version or the new
one.  Old version folders are kept until they are expired by the storage's own
lifecycle rules; ``remove_old_versions`` deletes those that the same ``Warehouse``
object wrote.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import scratch_path

LAYERS = ("bronze", "silver", "gold")
AUDIT = "audit"
EXPORTS = "exports"
REPORTING = "reporting"
REPORTS = "reports"


class ForeignTable(RuntimeError):
    """The catalog's table of this name belongs to another warehouse."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in declared order and type.

    Binding by name (never by position) keeps a builder that lists columns in
    another order from silently swapping them.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Warehouse:
    """Tables of the three layers under ``root``, registered in the session catalog.

    With a ``name``, the namespaces are ``<name>_bronze`` and so on.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self._written: list[str] = []

    # Catalog ---------------------------------------------------------------

    def create_namespaces(self) -> None:
        for layer in (*LAYERS, AUDIT, EXPORTS, REPORTING, REPORTS):
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(layer)}")

    def namespace(self, layer: str) -> str:
        return f"{self.name}_{layer}" if self.name else layer

    def qualified(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    def exists(self, layer: str, table: str) -> bool:
        """Whether the table is in the catalog; one of another root raises ``ForeignTable``."""
        if not self.spark.catalog.tableExists(self.qualified(layer, table)):
            return False
        self.location(layer, table)
        return True

    def table(self, layer: str, table: str) -> DataFrame:
        self.location(layer, table)
        return self.spark.table(self.qualified(layer, table))

    def location(self, layer: str, table: str) -> str:
        """The table's current folder, asked of the catalog each time since others may replace the table."""
        name = self.qualified(layer, table)
        info = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        location = info.where(F.col("col_name") == "Location").first()["data_type"]
        plain = lambda place: re.sub("^file:/+", "/", place)  # file:/a and file:///a are one folder
        if not plain(location).startswith(plain(self.root) + "/"):
            raise ForeignTable(f"{name} is stored at {location}, outside {self.root}; give each warehouse its own name")
        return location

    def _new_version(self, layer: str, table: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.root}/{layer}/{table}/v{stamp}-{uuid.uuid4().hex[:8]}"

    # Writes ----------------------------------------------------------------

    def write_version(self, layer: str, table: str, df: DataFrame, schema: T.StructType) -> tuple[str, int]:
        """Write ``df`` (bound to ``schema`` by name) as a new, not yet visible version.

        Returns the version folder and the number of rows written, counted while
        writing rather than by a second pass.
        """
        location = self._new_version(layer, table)
        self._written.append(location)
        observation = Observation(f"{layer}_{table}_{uuid.uuid4().hex[:6]}")
        conform(df, schema).observe(observation, F.count(F.lit(1)).alias("rows")).write.mode(
            "errorifexists"
        ).parquet(location)
        return location, int(observation.get["rows"])

    def commit_version(self, layer: str, table: str, location: str, schema: T.StructType) -> None:
        """Make a written version the table's current contents."""
        name = self.qualified(layer, table)
        if self.exists(layer, table):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(name)
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}'")

    def commit_versions(self, versions: list[tuple[str, str, str, T.StructType]]) -> None:
        """Make several written versions (layer, table, location, schema) current together.

        If one of them cannot be made current, the tables switched before it go back to
        their earlier contents and the error is raised.
        """
        earlier = [self.location(layer, table) if self.exists(layer, table) else None for layer, table, _, _ in versions]
        done = 0
        try:
            for version in versions:
                self.commit_version(*version)
                done += 1
        except Exception:
            for (layer, table, _, schema), location in zip(versions[:done], earlier):
                if location is None:
                    self.spark.sql(f"DROP TABLE {self.qualified(layer, table)}")
                else:
                    self.commit_version(layer, table, location, schema)
            raise

    def replace(self, layer: str, table: str, df: DataFrame, schema: T.StructType) -> int:
        """Empty and refill a table in one atomic step; returns the rows written."""
        location, rows = self.write_version(layer, table, df, schema)
        self.commit_version(layer, table, location, schema)
        return rows

    def empty(self, layer: str, table: str, schema: T.StructType) -> None:
        self.replace(layer, table, self.spark.createDataFrame([], schema), schema)

    def recreate(self, layer: str, table: str, schema: T.StructType) -> None:
        """Drop the table if present and create it empty with ``schema``."""
        if self.exists(layer, table):
            self.spark.sql(f"DROP TABLE {self.qualified(layer, table)}")
        self.empty(layer, table, schema)

    def append(self, layer: str, table: str, df: DataFrame, schema: T.StructType) -> int:
        """Add rows to a table; the files become visible when the write job commits."""
        if not self.exists(layer, table):
            return self.replace(layer, table, df, schema)
        observation = Observation(f"{layer}_{table}_append_{uuid.uuid4().hex[:6]}")
        conform(df, schema).observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(
            self.location(layer, table)
        )
        self.spark.catalog.refreshTable(self.qualified(layer, table))
        return int(observation.get["rows"])

    # Partitions --------------------------------------------------------------

    def create_partitioned(self, layer: str, table: str, schema: T.StructType, partition_by: list[str]) -> None:
        """Create a partitioned table without partitions, unless it exists."""
        if self.exists(layer, table):
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        keys = ", ".join(f"`{c}`" for c in partition_by)
        name, location = self.qualified(layer, table), self._new_version(layer, table)
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({keys}) LOCATION '{location}'")

    def replace_partitions(self, layer: str, table: str, old: list[str], new: dict[str, str]) -> None:
        """Forget the partitions ``old`` (full specifications), where they exist, and add ``new``
        (specification: folder); the folders of other partitions are not touched."""
        name = self.qualified(layer, table)
        self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(f'PARTITION ({spec})' for spec in old)}")
        if new:
            added = " ".join(f"PARTITION ({spec}) LOCATION '{location}'" for spec, location in new.items())
            self.spark.sql(f"ALTER TABLE {name} ADD {added}")
        self.spark.catalog.refreshTable(name)

    def write_load(self, layer: str, table: str, df: DataFrame, schema: T.StructType, load: int) -> None:
        """Store ``df`` as the partition ``load`` of a table partitioned by it, in place of what a
        stopped run may have left there."""
        self.create_partitioned(layer, table, schema, ["load"])
        folder = f"{self.location(layer, table)}/{uuid.uuid4().hex}"
        df.select(*[c for c in schema.names if c != "load"]).write.mode("errorifexists").parquet(folder)
        self.replace_partitions(layer, table, [f"load={load}"], {f"load={load}": folder})

    # Old versions --------------------------------------------------------------

    def remove_old_versions(self) -> list[str]:
        """Delete the folders of table versions that this object wrote and that no table
        uses any more; returns the folders of earlier runs that remain.

        What an earlier run wrote is never deleted here: the returned folders are for the
        storage's own tools.
        """
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        path = lambda location: jvm.org.apache.hadoop.fs.Path(location)
        plain = lambda location: path(location).toUri().getPath()
        used = set()
        for layer in (*LAYERS, AUDIT, REPORTS):
            for table in self.spark.catalog.listTables(self.namespace(layer)):
                if not table.isTemporary:
                    used.add(plain(self.location(layer, table.name)))
        for location in self._written:
            if plain(location) not in used:
                path(location).getFileSystem(conf).delete(path(location), True)
        self._written = [location for location in self._written if plain(location) in used]
        remaining = []
        for layer in (*LAYERS, AUDIT, REPORTS):
            for found in path(self.root).getFileSystem(conf).globStatus(path(f"{self.root}/{layer}/*/v*")) or []:
                if found.getPath().toUri().getPath() not in used:
                    remaining.append(found.getPath().toString())
        return remaining

    # Views -----------------------------------------------------------------

    def publish_view(self, name: str, layer: str, table: str) -> None:
        """A lasting view ``reporting.<name>`` of the table's current contents, for every session."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(REPORTING, name)} AS SELECT * FROM {self.qualified(layer, table)}"
        )

    def export_partitioned(self, name: str, df: DataFrame, schema: T.StructType, partition_by: list[str]) -> DataFrame:
        """Write ``df`` in one folder per value of ``partition_by`` and return it read back.

        ``exports.<name>`` is a view of the newest complete export; replacing the view
        is one step, so readers see the earlier export or the new one.  Rows are brought
        together by folder before writing, and adaptive execution splits large folders.
        """
        location = self._new_version(EXPORTS, name)
        together = conform(df, schema).hint("rebalance", *[F.col(c) for c in partition_by])
        together.write.mode("errorifexists").partitionBy(*partition_by).parquet(location)
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
        view = self.qualified(EXPORTS, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{location}`")
        return self.spark.table(view)


def open_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """The warehouse at ``root``; without one, a new one below the session's shared
    checkpoint folder with namespaces of its own."""
    if root:
        return Warehouse(spark, root)
    return Warehouse(spark, scratch_path(spark, "warehouse"), f"scratch_{uuid.uuid4().hex[:12]}")
