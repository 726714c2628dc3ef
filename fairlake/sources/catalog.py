"""Layer catalog: bronze, silver and gold namespaces whose tables are replaced by a staged copy and a swap.

Plain Parquet tables support neither ``UPDATE`` nor ``CREATE OR REPLACE TABLE ... AS``, and a table cannot be
overwritten by a query that reads it. Each write therefore goes to a fresh version folder under the table's
folder; only when the write has finished is the catalog entry pointed at it (``ALTER TABLE ... SET LOCATION``).
Readers never see a half-written table, a query may replace the table it reads, and a job restarted after a
stop simply writes another version, so reruns replace and never append.

Tables that small changes keep current are partitioned by ranges of ``row_id``. A change then writes a version that
holds only the ranges it touches, and the catalog finds every other range where it was.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Partition column of tables stored by ranges of ``row_id``.
RANGE = "row_range"
#: Ends the name of a version that holds only some ranges of its table.
PART = "-part"

LAKE_ROOT_CONF = "spark.fairlake.lake.root"


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for lineage cuts and intermediate tables.

    Uses the session's ``spark.checkpoint.dir``; only when the session names none and runs on one machine does it
    fall back to a folder under the warehouse.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def lake_root(spark: SparkSession) -> str:
    """Root folder of the layer tables: ``spark.fairlake.lake.root`` or ``<warehouse>/fairlake``."""
    configured = spark.conf.get(LAKE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/fairlake"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class LayerCatalog:
    """Namespaces and tables of the layered lake.

    ``namespaces`` maps a layer name ('bronze', 'silver', 'gold', ...) to the catalog namespace that holds it,
    so two jobs can keep separate lakes in one session. ``range_width`` is the number of ids in a range of the tables
    stored by ranges, about as many rows as fill a file; it must stay the same for the life of a lake.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, namespaces: dict[str, str] | None = None,
                 range_width: int = 1_000_000):
        self.spark = spark
        self.range_width = range_width
        # folders of ranges written by this object, by table: those in use and those replaced since
        self._written: dict[tuple, dict[int, str]] = {}
        self._replaced: dict[tuple, list[str]] = {}
        self.root = (root or lake_root(spark)).rstrip("/")
        self.namespaces = dict(namespaces or {})

    def namespace(self, layer: str) -> str:
        return self.namespaces.get(layer, layer)

    def qualified(self, layer: str, table: str) -> str:
        return f"{_quote(self.namespace(layer))}.{_quote(table)}"

    def create_layers(self, layers=("bronze", "silver", "gold")) -> None:
        """Create each layer's namespace if absent, with its folder under the lake root."""
        for layer in layers:
            ns = self.namespace(layer)
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {_quote(ns)} LOCATION '{self.root}/{ns}.db'"
            )

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace(layer)}.{table}")

    def recover(self, layer: str, table: str) -> bool:
        """Whether the table exists, after entering its newest complete version if this session doesn't know it.

        A session without a lasting catalog forgets its tables when it ends; their files stay in the lake folder.
        """
        if self.exists(layer, table):
            return True
        folder = f"{self.root}/{self.namespace(layer)}.db/{table}"
        versions = [marker.rsplit("/", 1)[0] for marker in self._found(f"{folder}/v*/_SUCCESS")]
        if not versions:
            return False
        self.create_layers([layer])
        whole = max((i for i, v in enumerate(versions) if not v.endswith(PART)), default=0)
        folders = [f for version in versions[whole:] for f in self._found(f"{version}/{RANGE}=*")]
        if folders:
            newest = {int(f.rsplit("=", 1)[1]): f for f in folders}
            self._enter_ranges(layer, table, self.spark.read.parquet(*folders), versions[whole], newest)
        else:
            self.spark.sql(f"CREATE TABLE {self.qualified(layer, table)} USING parquet LOCATION '{versions[-1]}'")
        return True

    def _path(self, name: str) -> tuple:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _found(self, pattern: str) -> list[str]:
        """The files and folders that match a pattern, by name."""
        system, path = self._path(pattern)
        return sorted(f.getPath().toString() for f in system.globStatus(path) or [])

    def table(self, layer: str, table: str, ranges: list[int] | None = None) -> DataFrame:
        """The table's rows, or those in some ranges of ``row_id``; other ranges are then not read."""
        rows = self.spark.table(self.qualified(layer, table))
        if ranges is not None:
            rows = rows.where((F.col(RANGE) if self.by_range(layer, table) else self._range()).isin(ranges))
        return rows.drop(RANGE)

    def by_range(self, layer: str, table: str) -> bool:
        """Whether a table is stored by ranges of ``row_id``."""
        return RANGE in self.spark.table(self.qualified(layer, table)).columns

    def _range(self) -> Column:
        """The range of a row; rows without an id lie in the first."""
        return F.expr(f"coalesce(row_id div {self.range_width}, 0)")

    def ranges_of(self, rows: DataFrame) -> list[int]:
        """The ranges in which the ``row_id`` of these rows lie; there are as many as the table has files, not rows."""
        return sorted(r[0] for r in rows.select(self._range()).distinct().collect())

    def write_ranges(self, df: DataFrame, layer: str, table: str, ranges: list[int] | None = None, dealt: bool = False) -> DataFrame:
        """Replace some ranges of a table by ``df``, which holds all their rows; without ``ranges`` the whole table.

        Files of other ranges stay as they are. A table not yet stored by ranges is rewritten once. ``dealt`` says that
        ``df`` is read from a table stored by the same ranges, so that its rows need no shuffle.
        """
        self.create_layers([layer])
        name = self.qualified(layer, table)
        if ranges is not None and not (self.recover(layer, table) and self.by_range(layer, table)):
            if self.exists(layer, table):
                df, dealt = df.unionByName(self.table(layer, table).where(~self._range().isin(ranges))), False
            ranges = None
        version = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}{PART if ranges is not None else ''}"
        path = f"{self.root}/{self.namespace(layer)}.db/{table}/{version}"
        for k in ranges or []:  # a range that loses all its rows still has a folder, which replaces the earlier one
            system, folder = self._path(f"{path}/{RANGE}={k}")
            system.mkdirs(folder)
        rows = df.withColumn(RANGE, self._range())
        (rows if dealt else rows.hint("rebalance", RANGE)).write.mode("append").partitionBy(RANGE).parquet(path)
        written = {int(f.rsplit("=", 1)[1]): f for f in self._found(f"{path}/{RANGE}=*")}
        own = self._written.setdefault((layer, table), {})
        self._replaced.setdefault((layer, table), []).extend(own.pop(k) for k in list(own) if ranges is None or k in written)
        own.update(written)
        if ranges is None and not written:  # an empty table has no ranges; this one keeps its columns
            return self.write(df, layer, table)
        if ranges is None:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self._enter_ranges(layer, table, df, path, written)
        else:
            known = {int(r[0].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
            for k in known & set(written):
                self.spark.sql(f"ALTER TABLE {name} PARTITION ({RANGE}={k}) SET LOCATION '{written[k]}'")
            self._add_ranges(name, {k: f for k, f in written.items() if k not in known})
        return self.table(layer, table)

    def _enter_ranges(self, layer: str, table: str, like: DataFrame, path: str, ranges: dict[int, str]) -> None:
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in like.schema)
        name = self.qualified(layer, table)
        self.spark.sql(f"CREATE TABLE {name} ({columns}, {RANGE} bigint) USING parquet PARTITIONED BY ({RANGE}) LOCATION '{path}'")
        self._add_ranges(name, ranges)

    def _add_ranges(self, name: str, ranges: dict[int, str]) -> None:
        if ranges:
            self.spark.sql(f"ALTER TABLE {name} ADD " + " ".join(f"PARTITION ({RANGE}={k}) LOCATION '{f}'" for k, f in ranges.items()))
        self.spark.sql(f"REFRESH TABLE {name}")

    def drop_replaced(self, layer: str, table: str) -> None:
        """Delete the ranges of a table that this object wrote and has replaced since; what others wrote stays.

        Only for when no query on an earlier state is still to run.
        """
        for old in self._replaced.pop((layer, table), []):
            system, path = self._path(old)
            system.delete(path, True)

    def write(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table's contents with ``df``: write a new version folder, then swap the catalog entry.

        Returns the table as read back after the swap.
        """
        self.create_layers([layer])
        ns = self.namespace(layer)
        version = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{ns}.db/{table}/{version}"
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        name = self.qualified(layer, table)
        if self.exists(layer, table) and self.spark.table(name).schema.simpleString() == df.schema.simpleString():
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            # a new table, or one whose columns change: the entry is replaced, its files stay in place
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
        if partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {name}")
        return self.spark.table(name)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        """Append rows as a new file set under the table's current location (used for logs)."""
        self.create_layers([layer])
        if not self.exists(layer, table):
            self.write(df, layer, table)
            return
        df.write.mode("append").format("parquet").insertInto(self.qualified(layer, table))
        self.spark.sql(f"REFRESH TABLE {self.qualified(layer, table)}")

    def replace_view(self, df: DataFrame, view: str) -> None:
        """Name a query for the session, replacing an earlier view of that name."""
        df.createOrReplaceTempView(view)
