"""Reading the delivered tables and writing the tables the jobs maintain.

Delivered tables sit in one folder as ``<name>.parquet``. Maintained tables
(bronze appends, pre-silver, silver, reports) are Parquet folders in a *lake*:
``<lake>/<layer>/<name>``. The lake is a shared folder, never a machine-local one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from zestline.session import new_run_dir

ROWS_PER_TASK = 250_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one delivered table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def tasks_for(stored: DataFrame) -> int:
    """How many tasks a stored table's rows should be dealt over, so that each gets a bounded number.

    Counting the rows reads only what Parquet notes at the end of each file.
    """
    return max(stored.sparkSession.sparkContext.defaultParallelism, -(-stored.count() // ROWS_PER_TASK))


def spread(stored: DataFrame, *columns: str) -> DataFrame:
    """Deal a stored table's rows over tasks by some columns.

    Work that groups by these and other columns then needs no further shuffle, and its
    memory does not grow with the table.
    """
    return stored.repartition(tasks_for(stored), *columns)


def local_path(path: str) -> str | None:
    """The local file system path of ``path``, or None for a remote URI."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        return "/" + rest.lstrip("/")
    return None if "://" in path else path


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, empty if there is none, as Spark's own file systems resolve the path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else []


def list_tables(root: str, suffix: str = "") -> list[str]:
    """Names of the tables in a folder whose name ends with ``suffix``; no data is read."""
    names: list[str] = []
    entries = file_names(SparkSession.active(), root)
    for entry in entries:
        if entry.startswith("."):
            continue
        name = entry[: -len(".parquet")] if entry.endswith(".parquet") else entry
        if name.endswith(suffix):
            names.append(name)
    return sorted(set(names))


class Lake:
    """Parquet tables under one shared folder, grouped by layer.

    Every write fills a numbered folder of its own below ``<layer>/<name>`` and counts
    from the moment Spark marks that folder as finished. So a table can be computed
    from itself, readers never see half a write, and what a crash leaves behind is
    ignored. A folder ``v=<n>`` holds a whole table, ``add=<n>`` further rows, and
    ``part=<n>`` the new contents of those parts (partition folders) that it names.
    There is one writer at a time for each table. No folder is deleted here, so
    running queries keep what they read.

    Writes are numbered one after the other unless the caller numbers them: a stream
    gives each micro-batch's number, so a batch that runs again replaces what it wrote.
    :meth:`publish` makes a table selectable by name; its view moves along with every write.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Lake":
        """A new, empty lake for one run (used when the caller names none)."""
        return cls(spark, new_run_dir(spark, purpose))

    def path(self, layer: str, name: str) -> str:
        return f"{self.location}/{layer}/{name}"

    def _writes(self, layer: str, name: str) -> list[tuple[int, str]]:
        """(number, folder) of every write, newest first, finished or not."""
        entries = [entry.partition("=") for entry in file_names(self.spark, self.path(layer, name))]
        return sorted(((int(number), f"{kind}={number}") for kind, _, number in entries
                       if kind in ("v", "add", "part") and number.isdigit()), reverse=True)

    def parts(self, layer: str, name: str, before: int | None = None) -> dict[str, str]:
        """The folders that make up a table, below its own, by the name of the part that they hold."""
        found: dict[str, str] = {}
        for number, folder in self._writes(layer, name):
            if before is not None and number >= before:
                continue
            entries = file_names(self.spark, f"{self.path(layer, name)}/{folder}")
            if "_SUCCESS" not in entries:
                continue
            if folder.startswith("add="):
                found[folder] = folder
                continue
            inside = [entry for entry in entries if "=" in entry]
            for part in inside:
                found.setdefault(part, f"{folder}/{part}")
            if folder.startswith("v="):
                if not inside:
                    found["whole"] = folder
                break
        return found

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.parts(layer, name))

    def written(self, layer: str, name: str, number: int) -> bool:
        """Whether the write with this number is finished."""
        return any(own == number and "_SUCCESS" in file_names(self.spark, f"{self.path(layer, name)}/{folder}")
                   for own, folder in self._writes(layer, name))

    def read(self, layer: str, name: str, before: int | None = None, only: list[str] | None = None) -> DataFrame | None:
        """The table as of its last finished write, or as it was before write number ``before``.

        ``only`` names the parts to read. None if there is no such table or part.
        """
        folders = [folder for part, folder in self.parts(layer, name, before).items() if only is None or part in only]
        if not folders:
            return None
        # Added rows may bring columns that the first ones lack.
        merge = any(folder.startswith("add=") for folder in folders)
        return self.spark.read.option("mergeSchema", merge).parquet(*[f"{self.path(layer, name)}/{folder}" for folder in folders])

    def write(self, df: DataFrame, layer: str, name: str, number: int | None = None, part_by: str | None = None) -> DataFrame:
        """Replace a table and return what is stored; ``part_by`` splits it into parts by a column's values."""
        return self._store(df, layer, name, "v", number, part_by)

    def append(self, df: DataFrame, layer: str, name: str, number: int | None = None) -> DataFrame:
        """Add rows to a table, creating it if need be."""
        return self._store(df, layer, name, "add", number)

    def replace_parts(self, df: DataFrame, layer: str, name: str, part_by: str) -> DataFrame:
        """Replace those parts of a table that ``df`` has rows for; all other parts stay as they are."""
        return self._store(df, layer, name, "part", part_by=part_by)

    def merge_parts(self, rows: DataFrame, layer: str, name: str, part_by: str, part: Column,
                    merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Merge rows into a table, rewriting only the parts that they fall in; creates the table if need be.

        ``part`` gives a row's part and is kept out of the table's columns;
        ``merge`` gets the stored rows of the parts concerned and the new rows.
        """
        touched = [f"{part_by}={row[0]}" for row in rows.select(part).distinct().collect()]  # one value a part
        if not touched:
            return self.read(layer, name) if self.exists(layer, name) else self.write(merge(rows, rows), layer, name)
        stored = self.read(layer, name, only=touched)
        merged = merge(rows.limit(0) if stored is None else stored, rows)
        return self.replace_parts(merged.withColumn(part_by, part).hint("rebalance", part_by), layer, name, part_by)

    def _store(self, df: DataFrame, layer: str, name: str, kind: str, number: int | None = None,
               part_by: str | None = None) -> DataFrame:
        if number is None:
            number = max([own for own, _ in self._writes(layer, name)], default=0) + 1
        writer = df.write.mode("overwrite")
        (writer.partitionBy(part_by) if part_by else writer).parquet(f"{self.path(layer, name)}/{kind}={number}")
        if self._publishes(layer, name):
            self.publish(layer, name)
        return self.read(layer, name)

    def publish(self, layer: str, name: str) -> str:
        """Make a table selectable for every session that shares the catalogue, as the view ``<layer>_<name>``.

        The view names the folders that make up the table now, so each later write
        by this class replaces it: readers get the new rows without doing anything.
        """
        folders = ",".join(sorted(self.parts(layer, name).values()))
        path = f"{self.path(layer, name)}/{{{folders}}}" if "," in folders else f"{self.path(layer, name)}/{folders}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}_{name} TBLPROPERTIES ('lake' = '{self.location}') AS SELECT * FROM parquet.`{path}`")
        return f"{layer}_{name}"

    def _publishes(self, layer: str, name: str) -> bool:
        view = f"{layer}_{name}"
        return view.isidentifier() and self.spark.catalog.tableExists(view) and \
            self.spark.sql(f"SHOW TBLPROPERTIES {view} ('lake')").first()["value"] == self.location
