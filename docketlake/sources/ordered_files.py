"""Single CSV files in a given order, written by many tasks.

Rows are sorted by range, so each task writes one stretch of a file as plain lines. The
finished parts are then joined one after another into the file that readers see. No task
and no process holds more than a stretch of it.
"""

from __future__ import annotations

import csv
import io
import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE_OPTIONS = {"escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_COPY_BYTES = 1 << 20


def write_ordered_csv(df: DataFrame, folder: str, order: Sequence[str], by: Sequence[str] = (),
                      titles: Mapping[str, str] | None = None, also: DataFrame | None = None) -> str:
    """Write ``df`` as one CSV file with a header, its rows in ``order``.

    The file is ``<folder>/rows.csv``. With ``by``, each combination of these columns gets its
    own, ``<folder>/<column>=<value>/.../rows.csv``. ``also`` lists further combinations, whose
    files get a header only. A file of that name is replaced once the new one is whole;
    other files are left alone. ``titles`` renames columns on the way out.
    """
    spark = df.sparkSession
    columns = [c for c in df.columns if c not in by]
    names = io.StringIO()
    csv.writer(names, lineterminator="").writerow([(titles or {}).get(c, c) for c in columns])
    heads = df.select(*by).distinct() if by else spark.range(1).select()
    if also is not None:
        heads = heads.unionByName(also.select(*by)).distinct()
    keys = [f"_order_{i}" for i in range(len(order))]
    lines = df.select(*by, F.lit(1).alias("_kind"), *[F.col(c).alias(k) for c, k in zip(order, keys)],
                      F.to_csv(F.struct(*columns), _LINE_OPTIONS).alias("_line"))
    lines = lines.unionByName(heads.select(*by, F.lit(0).alias("_kind"), F.lit(names.getvalue()).alias("_line")), allowMissingColumns=True)
    parts = f"{folder.rstrip('/')}/_parts-{uuid.uuid4().hex}"
    writer = (lines.repartitionByRange(*by, "_kind", *keys).sortWithinPartitions(*by, "_kind", *keys)
              .select(*by, F.col("_line").alias("value")).write)
    (writer.partitionBy(*by) if by else writer).text(parts)
    _join_parts(spark, parts, folder.rstrip("/"))
    return folder


def _join_parts(spark: SparkSession, parts: str, folder: str) -> None:
    """Join the part files of each folder under ``parts`` into one under ``folder``, in the
    order of their tasks, and remove ``parts``, which this call's caller has written."""
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    root = hadoop.fs.Path(parts)
    files = root.getFileSystem(conf)
    found, listing = defaultdict(list), files.listFiles(root, True)
    while listing.hasNext():
        path = listing.next().getPath()
        if number := re.match(r"part-(\d+)", path.getName()):
            found[path.getParent().toString()].append((int(number[1]), path))
    base = files.makeQualified(root).toString()
    replace = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
    replace[0] = hadoop.fs.Options.Rename.OVERWRITE
    for parent, numbered in found.items():
        target = hadoop.fs.Path(f"{folder}{parent.removeprefix(base)}/rows.csv")
        whole = [path for _, path in sorted(numbered, key=lambda item: item[0])]
        if len(whole) > 1:
            joined = hadoop.fs.Path(f"{parent}/joined")
            out = files.create(joined)
            try:
                for path in whole:
                    part = files.open(path)
                    try:
                        hadoop.io.IOUtils.copyBytes(part, out, _COPY_BYTES, False)
                    finally:
                        part.close()
            finally:
                out.close()
            whole = [joined]
        files.mkdirs(target.getParent())
        hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(whole[0], target, replace)
    files.delete(root, True)
