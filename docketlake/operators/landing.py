"""Landing-area checks: inventory, schema baselines, verdicts and audits.

Every check is a query over the object listing (``path, modified, size_bytes, header,
utf8``), one verdict row per object, instead of a per-file assertion that stops at the
first failure. A directory's baseline is the header of its oldest CSV (smallest
``modified``, then path), found with one ``min_by`` aggregate per directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CSV_SUFFIX = ".csv"
INDEX_NAMES = ("Unnamed: 0", "")
DEFAULT_EXCLUDED = ("landing/src_00000/",)

NOT_CSV = "not csv"
SCHEMA_MISMATCH = "schema mismatch"
INCONSISTENT = "inconsistent directory"
UNREADABLE = "no header or a record longer than it"
NOT_UTF8 = "not utf8"
DEVIANT = "deviant header"
MIXED = "mixed directory"


def directory_of(path: Column | str) -> Column:
    """The path up to, not including, its last '/' ('' when it has none)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^(.*)/", 1)


def is_csv(path: Column | str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(CSV_SUFFIX)


def underscored(header: Column) -> Column:
    """The header with every space in every name replaced by '_'."""
    return F.transform(header, lambda n: F.replace(n, F.lit(" "), F.lit("_")))


def file_inventory(files: DataFrame) -> DataFrame:
    """Each object with its directory, base name, CSV flag, header and catalog table name."""
    base = F.substring_index("path", "/", -1)
    stem = F.regexp_replace(base, r"\.csv$", "")
    return files.select(
        "path",
        directory_of("path").alias("directory"),
        base.alias("base_name"),
        is_csv("path").alias("is_csv"),
        "modified",
        "header",
        F.when(is_csv("path"), F.concat(F.lit("src_"), F.replace(stem, F.lit("-"), F.lit("_")))).alias("table_name"),
    )


def oldest_schema(files: DataFrame) -> DataFrame:
    """Per directory holding a CSV: the oldest CSV's path and header (ties by path)."""
    csv = files.where(is_csv("path")).withColumn("directory", directory_of("path"))
    first = F.min_by(F.struct("path", "header"), F.struct("modified", "path"))
    return csv.groupBy("directory").agg(first.alias("_b")).select(
        "directory", F.col("_b.path").alias("baseline_path"), F.col("_b.header").alias("baseline_header")
    )


def _csv_with_baseline(files: DataFrame) -> DataFrame:
    csv = files.where(is_csv("path")).withColumn("directory", directory_of("path"))
    return csv.join(oldest_schema(files), "directory", "left")


def check_new_schema(files: DataFrame) -> DataFrame:
    """Per CSV: header equal to the baseline strictly, and after spaces become '_'."""
    j = _csv_with_baseline(files)
    return j.select(
        "path", "directory",
        F.col("header").eqNullSafe(F.col("baseline_header")).alias("strict_ok"),
        underscored(F.col("header")).eqNullSafe(underscored(F.col("baseline_header"))).alias("staging_ok"),
    )


def deviant_files(files: DataFrame) -> DataFrame:
    """Per directory holding a CSV: the sorted CSVs whose raw header is not the baseline."""
    j = _csv_with_baseline(files)
    deviant = ~F.col("header").eqNullSafe(F.col("baseline_header"))
    agg = j.groupBy("directory").agg(F.array_sort(F.collect_list(F.when(deviant, F.col("path")))).alias("deviants"))
    return agg.withColumn("consistent", F.size("deviants") == 0)


def audit_non_csv(files: DataFrame) -> DataFrame:
    """Objects whose path does not end in '.csv' (case-sensitive)."""
    return files.where(~is_csv("path")).select(directory_of("path").alias("directory"), "path")


def _ancestors(directory: Column) -> Column:
    parts = F.split(directory, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/"))


def audit_mixed_dirs(files: DataFrame) -> DataFrame:
    """Directories that directly hold objects and are also a proper ancestor of another
    object's directory, with their count of direct objects."""
    direct = files.groupBy(directory_of("path").alias("directory")).agg(F.count(F.lit(1)).alias("direct_files"))
    with_parent = direct.where(F.size(F.split("directory", "/")) > 1)
    ancestors = with_parent.select(F.explode(_ancestors(F.col("directory"))).alias("directory")).distinct()
    return direct.join(ancestors, "directory", "left_semi")


def exclude_prefixes(files: DataFrame, prefixes: Sequence[str] = DEFAULT_EXCLUDED) -> DataFrame:
    """Objects under none of the path prefixes (case-sensitive); all columns unchanged."""
    keep = F.lit(True)
    for p in prefixes:
        keep = keep & ~F.col("path").startswith(p)
    return files.where(keep)


def clean_cells(cells: Column | str) -> Column:
    """Every LF becomes a space and every CR is removed, in every cell; nulls stay null."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return F.transform(c, lambda v: F.translate(v, "\n\r", " "))


def clean_line_breaks(rows: DataFrame) -> DataFrame:
    """Landed rows with line breaks removed from their cells."""
    return rows.select("path", "line_no", clean_cells("cells").alias("cells"))


def _has_index(header: Column) -> Column:
    return F.coalesce(F.element_at(F.when(F.size(header) > 0, header), 1).isin(*INDEX_NAMES), F.lit(False))


def production_columns(header: Column) -> Column:
    """Header with a leading saved-index name dropped and spaces replaced by '_'."""
    trimmed = F.when(_has_index(header), F.slice(header, 2, F.size(header))).otherwise(header)
    return underscored(trimmed)


def sanitize_columns(files: DataFrame) -> DataFrame:
    """Per CSV: production column names and whether a saved index column was dropped."""
    return files.where(is_csv("path")).select(
        "path", production_columns(F.col("header")).alias("columns"), _has_index(F.col("header")).alias("dropped_index")
    )


def align_to_baseline(rows: DataFrame, accepted: DataFrame, baselines: DataFrame) -> DataFrame:
    """Records of accepted files under their directory's production columns.

    Adds ``columns``: the names of the directory's baseline header, a saved index column
    dropped and spaces as '_'. ``cells`` lose the index column's cell and their line breaks;
    missing last cells become null.
    """
    header = F.col("baseline_header")
    layout = baselines.select("directory", production_columns(header).alias("columns"), _has_index(header).alias("_index"))
    kept = F.when(F.col("_index"), F.slice("cells", 2, F.greatest(F.size("cells"), F.lit(1)))).otherwise(F.col("cells"))
    padded = F.transform("columns", lambda _, i: F.get(F.col("_cells"), i))
    return (rows.join(accepted, "path").join(layout, "directory")
            .withColumn("_cells", clean_cells(kept)).withColumn("cells", padded).drop("_index", "_cells"))


def landed_rows_typed(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Long form of every CSV record: the n-th header name paired with the n-th cell
    (``position`` from 1), with the file's encoding."""
    csv = files.where(is_csv("path")).select(
        "path", "header", F.when(F.col("utf8"), F.lit("utf-8")).otherwise(F.lit("latin-1")).alias("encoding")
    )
    j = rows.join(csv, "path")
    n = F.least(F.size("header"), F.size("cells"))
    pairs = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.struct(i.alias("position"), F.element_at("header", i).alias("column_name"),
                           F.element_at("cells", i).alias("value")),
    )
    return j.where(n > 0).select("path", "line_no", "encoding", F.inline(pairs)).select(
        "path", "line_no", "position", "column_name", "value", "encoding"
    )


def ingest_verdicts(files: DataFrame, arrival_order: bool = False) -> DataFrame:
    """Verdict per object: accepted, or the first failing reason.

    'not csv' for a non-CSV object; 'schema mismatch' when its header, spaces read as
    '_', differs from its directory's baseline; 'inconsistent directory' when another CSV
    of the directory has a header that is not exactly the baseline. With
    ``arrival_order`` only CSVs that arrived before the object (by modified, then
    path) count, as a stream that decides each object when it lands would.
    """
    csv = _csv_with_baseline(files).withColumn("_deviant", ~F.col("header").eqNullSafe(F.col("baseline_header")))
    place = F.struct("modified", "path")
    # Joined back from one row a directory, so a directory with most files spreads over tasks.
    deviants = csv.where("_deviant").groupBy("directory").agg(F.count(F.lit(1)).alias("_deviants"), F.min(place).alias("_first"))
    blocked = F.col("_first") < place if arrival_order else F.col("_deviants") > F.col("_deviant").cast("int")
    checked = csv.join(deviants, "directory", "left").select(
        "path", "directory",
        F.when(~underscored(F.col("header")).eqNullSafe(underscored(F.col("baseline_header"))), F.lit(SCHEMA_MISMATCH))
        .when(blocked, F.lit(INCONSISTENT))
        .alias("reason"),
    )
    non_csv = files.where(~is_csv("path")).select("path", directory_of("path").alias("directory"), F.lit(NOT_CSV).alias("reason"))
    out = checked.unionByName(non_csv)
    return out.select("path", "directory", F.col("reason").isNull().alias("accepted"), "reason")


def lake_audit(files: DataFrame, excluded: Sequence[str] = ()) -> DataFrame:
    """Findings ``(directory, path, issue)`` over the objects outside ``excluded`` prefixes."""
    kept = exclude_prefixes(files, excluded)
    non_csv = audit_non_csv(kept).withColumn("issue", F.lit(NOT_CSV))
    not_utf8 = kept.where(F.col("utf8") == F.lit(False)).select(
        directory_of("path").alias("directory"), "path", F.lit(NOT_UTF8).alias("issue")
    )
    dev = _csv_with_baseline(kept).where(~F.col("header").eqNullSafe(F.col("baseline_header"))).select(
        "directory", "path", F.lit(DEVIANT).alias("issue")
    )
    mixed = audit_mixed_dirs(kept).select("directory", F.col("directory").alias("path"), F.lit(MIXED).alias("issue"))
    return non_csv.unionByName(not_utf8).unionByName(dev).unionByName(mixed)


_DIR_SQL = "regexp_extract(path, '^(.*)/', 1)"

BASELINE_SQL = f"""
SELECT {_DIR_SQL} AS directory, arg_min(struct_pack(path, header), struct_pack(modified, path)) AS b
FROM landed_files WHERE suffix(path, '.csv') GROUP BY 1
"""

FILE_INVENTORY_SQL = f"""
SELECT path, {_DIR_SQL} AS directory, regexp_extract(path, '[^/]*$', 0) AS base_name, suffix(path, '.csv') AS is_csv,
       modified, header,
       CASE WHEN suffix(path, '.csv') THEN
            'src_' || replace(regexp_replace(regexp_extract(path, '[^/]*$', 0), '\\.csv$', ''), '-', '_') END AS table_name
FROM landed_files
"""

OLDEST_SCHEMA_SQL = f"SELECT directory, b.path AS baseline_path, b.header AS baseline_header FROM ({BASELINE_SQL})"

_CSV_WITH_BASELINE_SQL = f"""
SELECT f.*, {_DIR_SQL} AS directory, b.b.header AS baseline_header
FROM landed_files f JOIN ({BASELINE_SQL}) b ON b.directory = {_DIR_SQL}
WHERE suffix(f.path, '.csv')
"""

CHECK_NEW_SCHEMA_SQL = f"""
SELECT path, directory, header IS NOT DISTINCT FROM baseline_header AS strict_ok,
       list_transform(header, lambda x: replace(x, ' ', '_'))
           IS NOT DISTINCT FROM list_transform(baseline_header, lambda x: replace(x, ' ', '_')) AS staging_ok
FROM ({_CSV_WITH_BASELINE_SQL})
"""

DEVIANT_FILES_SQL = f"""
SELECT directory, coalesce(list_sort(list(path) FILTER (WHERE header IS DISTINCT FROM baseline_header)), []) AS deviants,
       count(*) FILTER (WHERE header IS DISTINCT FROM baseline_header) = 0 AS consistent
FROM ({_CSV_WITH_BASELINE_SQL}) GROUP BY directory
"""

AUDIT_NON_CSV_SQL = f"SELECT {_DIR_SQL} AS directory, path FROM landed_files WHERE NOT suffix(path, '.csv')"

AUDIT_MIXED_DIRS_SQL = f"""
WITH d AS (SELECT {_DIR_SQL} AS directory, count(*) AS direct_files FROM landed_files GROUP BY 1)
SELECT directory, direct_files FROM d
WHERE EXISTS (SELECT 1 FROM d e WHERE starts_with(e.directory, d.directory || '/'))
"""

EXCLUDE_PREFIXES_SQL = "SELECT * FROM landed_files WHERE NOT starts_with(path, 'landing/src_00000/')"

CLEAN_LINE_BREAKS_SQL = """
SELECT path, line_no, list_transform(cells, lambda c: replace(replace(c, chr(13), ''), chr(10), ' ')) AS cells
FROM landed_rows
"""

SANITIZE_COLUMNS_SQL = """
SELECT path,
       list_transform(CASE WHEN len(header) > 0 AND header[1] IN ('Unnamed: 0', '') THEN header[2:] ELSE header END,
                      lambda x: replace(x, ' ', '_')) AS columns,
       coalesce(len(header) > 0 AND header[1] IN ('Unnamed: 0', ''), false) AS dropped_index
FROM landed_files WHERE suffix(path, '.csv')
"""

LANDED_ROWS_TYPED_SQL = """
SELECT r.path, r.line_no, i AS position, f.header[i] AS column_name, r.cells[i] AS value,
       CASE WHEN f.utf8 THEN 'utf-8' ELSE 'latin-1' END AS encoding
FROM landed_rows r JOIN landed_files f ON f.path = r.path AND suffix(f.path, '.csv'),
     range(1, least(len(f.header), len(r.cells)) + 1) t(i)
"""

VALIDATED_INGEST_SQL = f"""
WITH c AS (
    SELECT path, directory,
           list_transform(header, lambda x: replace(x, ' ', '_'))
               IS DISTINCT FROM list_transform(baseline_header, lambda x: replace(x, ' ', '_')) AS mismatch,
           (header IS DISTINCT FROM baseline_header)::INT AS deviant
    FROM ({_CSV_WITH_BASELINE_SQL})),
v AS (
    SELECT path, directory,
           CASE WHEN mismatch THEN 'schema mismatch'
                WHEN sum(deviant) OVER (PARTITION BY directory) - deviant > 0 THEN 'inconsistent directory' END AS reason
    FROM c
    UNION ALL
    SELECT path, {_DIR_SQL}, 'not csv' FROM landed_files WHERE NOT suffix(path, '.csv'))
SELECT path, directory, reason IS NULL AS accepted, reason FROM v
"""

INGEST_ON_ARRIVAL_SQL = VALIDATED_INGEST_SQL.replace(
    "sum(deviant) OVER (PARTITION BY directory) - deviant > 0",
    "coalesce(sum(deviant) OVER (PARTITION BY directory ORDER BY modified, path "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0",
).replace("(header IS DISTINCT FROM baseline_header)::INT AS deviant", "(header IS DISTINCT FROM baseline_header)::INT AS deviant, modified")

LAKE_AUDIT_SQL = f"""
WITH d AS (SELECT {_DIR_SQL} AS directory FROM landed_files GROUP BY 1)
SELECT {_DIR_SQL} AS directory, path, 'not csv' AS issue FROM landed_files WHERE NOT suffix(path, '.csv')
UNION ALL
SELECT {_DIR_SQL}, path, 'not utf8' FROM landed_files WHERE utf8 = false
UNION ALL
SELECT directory, path, 'deviant header' FROM ({_CSV_WITH_BASELINE_SQL}) WHERE header IS DISTINCT FROM baseline_header
UNION ALL
SELECT directory, directory, 'mixed directory' FROM d
WHERE EXISTS (SELECT 1 FROM d e WHERE starts_with(e.directory, d.directory || '/'))
"""
