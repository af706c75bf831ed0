"""Published tables: accepted files as all-string CSV tables, one for each directory.

Every cell comes back as it was. Cells hold no line breaks once they are cleaned, so line
feeds end the records, and a missing cell has a mark with a carriage return in it, which no
cell can equal. Which directory owns which table is kept in a register beside the data, so
two directories never share a table, in whatever batches their files arrive.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from docketlake.operators import landing as ops
from docketlake.session import checkpoint_dir

EXACT_CSV = {
    "header": "false", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n", "nullValue": "\rnone",
}
#: Tables registered at the same time; most of each one's time goes into listing its files.
REGISTERED_TOGETHER = 16
#: Files of a new directory up to which its table is told their names.
NAMED_FILES = 1_000
#: Records of one file that the same task writes; further ones may go to other tasks.
LINES_TOGETHER = 500_000


def csv_line(cells: Column | str) -> Column:
    """An array of cells without line breaks as one CSV line that ``EXACT_CSV`` reads back."""
    quoted = F.transform(cells, lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))
    return F.array_join(quoted, ",", EXACT_CSV["nullValue"])


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, None if there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_csv_table(spark: SparkSession, name: str, location: str, columns: Sequence[str], partition_column: str,
                       partitions: Sequence[str] | None = None) -> None:
    """Create or replace an all-string table ``name`` over the CSV files at ``location``. A
    data column with the partition column's name gets a '_' behind it. ``partitions`` are all
    values of the partition column; without them storage is searched, which takes longer."""
    cols = [f"{c}_" if c.lower() == partition_column.lower() else c for c in columns] + [partition_column]
    schema = ", ".join(f"`{c.replace('`', '``')}` STRING" for c in cols)
    name = f"`{name.replace('`', '``')}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    options = ", ".join(f"{k} {_quoted(v)}" for k, v in EXACT_CSV.items())
    spark.sql(f"CREATE TABLE {name} ({schema}) USING csv OPTIONS ({options}) "
              f"PARTITIONED BY (`{partition_column}`) LOCATION {_quoted(location)}")
    if partitions:
        column = f"`{partition_column}`"
        spark.sql(f"ALTER TABLE {name} ADD " + " ".join(f"PARTITION ({column} = {_quoted(p)})" for p in partitions))
    else:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def directory_table_name(directory: str) -> str:
    """Catalog name of a directory's production table: ``src_`` plus its path with everything
    but ASCII letters and digits read as '_'."""
    return "src_" + re.sub(r"[^A-Za-z0-9_]", "_", directory)


def own_tables(spark: SparkSession, directories: Iterable[str], register: str) -> tuple[dict[str, str], set[str]]:
    """The table of each directory, from the lasting ``register``, and the directories that are
    new and were added to it.

    The first directory of a name keeps it. One whose name is taken, also in other letter
    case, gets a checksum of its path behind its own. The register holds one row a directory.
    """
    known = read_or_none(spark, register)
    tables = {r["directory"]: r["table_name"] for r in known.collect()} if known is not None else {}
    taken, new = {name.lower() for name in tables.values()}, []
    for directory in sorted(set(directories) - tables.keys()):
        plain, digest = directory_table_name(directory), hashlib.sha256(directory.encode()).hexdigest()
        names = [plain, *(f"{plain}_{digest[:n]}" for n in range(8, 65))]
        tables[directory] = next(n for n in names if n.lower() not in taken)
        taken.add(tables[directory].lower())
        new.append((directory, tables[directory]))
    if new:
        spark.createDataFrame(new, "directory string, table_name string").coalesce(1).write.mode("append").parquet(register)
    return tables, {directory for directory, _ in new}


def _partition_folder(production: str, table: str, source_file: str) -> str:
    """The folder of one published file, named as Spark names those of partitions."""
    name = re.sub(r"""["#%'*/:=?\\{\[\]^\x01-\x1f\x7f]""", lambda c: f"%{ord(c[0]):02X}", source_file)
    return f"{production}/table_name={table}/source_file={name}"


def _find_published(production: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[os.path.exists(_partition_folder(production, *f)) for f in zip(batch["table_name"], batch["source_file"])]]

    return run


def _write_new(production: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    publication = uuid.uuid4().hex

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{publication}.csv"
        lines = (line for b in batches for line in zip(b["table_name"], b["source_file"], b["value"]))
        for file, its_lines in groupby(lines, itemgetter(0, 1)):
            folder = _partition_folder(production, *file)
            os.makedirs(folder, exist_ok=True)
            # Readers skip names with a '.' in front, so they never see half a file.
            unfinished = f"{folder}/.{name}.{task.taskAttemptId()}"
            with open(unfinished, "wb") as out:
                out.writelines(value.encode() + b"\n" for _, _, value in its_lines)
            os.replace(unfinished, f"{folder}/{name}")
        yield from ()

    return run


def _dealt(lines: DataFrame) -> DataFrame:
    """Opening a file costs more than its few lines, so files are dealt out by number: by size,
    adaptive execution would leave all of them to one task."""
    spark = lines.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * spark.sparkContext.defaultParallelism)
    return lines.repartition(parts, "table_name", "source_file", "piece").select("value", "table_name", "source_file")


def write_lines(lines: DataFrame, production: str) -> None:
    """Write ``(table_name, source_file, piece, value)`` as text, one folder for each file; what
    a file had in its folder before is replaced."""
    (_dealt(lines).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("table_name", "source_file").text(production))


def write_lines_locally(lines: DataFrame, files: DataFrame, production: str) -> None:
    """``write_lines`` for a local or mounted folder, where Hadoop starts several processes for
    each file it makes: tasks write new files themselves. ``files`` holds ``(table_name,
    source_file)`` of all lines; files that were published before are left to ``write_lines``."""
    if os.path.exists(production):
        checkpoint_dir(lines.sparkSession)
        before = files.mapInPandas(_find_published(production), files.schema).checkpoint()
        if not before.isEmpty():
            write_lines(lines.join(before, ["table_name", "source_file"], "left_semi"), production)
            lines = lines.join(before, ["table_name", "source_file"], "left_anti")
    (_dealt(lines).sortWithinPartitions("table_name", "source_file")
     .mapInPandas(_write_new(production), "written long").write.format("noop").mode("overwrite").save())


def _local_folder(spark: SparkSession, path: str) -> str | None:
    """The plain path of a local or mounted folder, None for any other storage."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def publish(spark: SparkSession, accepted: DataFrame, baselines: DataFrame, rows: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted files' rows to production and register one table per directory.

    ``accepted`` holds ``(path, directory)`` of accepted files, ``baselines`` holds
    ``(directory, baseline_header)`` and ``rows`` the files' data records. Rows are aligned
    with ``align_to_baseline``. One job writes all directories, as
    ``<out_dir>/production/table_name=<table>/source_file=<name>/``, with dynamic partition
    overwrite: publishing a file again replaces its own rows and leaves its siblings alone.
    Each directory is registered as an all-string CSV table partitioned by ``source_file``;
    a file without rows is a partition with an empty line, which readers skip. A directory
    whose only column was a saved index has nothing to publish. Returns ``(directory, table_name)``.
    """
    files = accepted.select("path", "directory", F.substring_index("path", "/", -1).alias("source_file"))
    # One row per directory reaches the driver: its name, column list and, if few, file names.
    named = files.groupBy("directory").agg(F.when(F.count(F.lit(1)) <= NAMED_FILES, F.collect_set("source_file")).alias("names"))
    found = (baselines.join(named, "directory")
             .select("directory", ops.production_columns(F.col("baseline_header")).alias("columns"), "names")
             .where(F.size("columns") > 0).collect())
    layouts = {r["directory"]: list(r["columns"]) for r in found}
    names, new = own_tables(spark, layouts, f"{out_dir}/table_register")
    partitions = {r["directory"]: r["names"] for r in found if r["directory"] in new}
    tables = spark.createDataFrame([(d, names[d]) for d in layouts], "directory string, table_name string")
    production = f"{out_dir}/production"
    lines = ops.align_to_baseline(rows, files, baselines).select(
        "directory", "source_file", csv_line("cells").alias("value"), F.floor(F.col("line_no") / LINES_TOGETHER).alias("piece"))
    empty = files.join(rows.select("path").distinct(), "path", "left_anti").select(
        "directory", "source_file", F.lit("").alias("value"), F.lit(0).cast("bigint").alias("piece"))
    lines, folder = lines.unionByName(empty).join(tables, "directory"), _local_folder(spark, production)
    if folder is None:
        write_lines(lines, production)
    else:
        write_lines_locally(lines, files.join(tables, "directory").select("table_name", "source_file"), folder)

    def register(directory: str) -> None:
        register_csv_table(spark, names[directory], f"{production}/table_name={names[directory]}", layouts[directory],
                           "source_file", partitions.get(directory))

    with ThreadPoolExecutor(REGISTERED_TOGETHER) as pool:
        list(pool.map(register, layouts))  # raises what a statement raised
    return tables
