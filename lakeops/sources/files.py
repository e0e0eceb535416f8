"""Raw landing files read from storage into the line table that the landing readers use.

Files are read by the text source, which cuts large ones into splits, so several workers share a file and none holds
it whole. Lines are numbered without a sort: each split counts its lines, and a running total over the splits of a
file gives the number of the first line of each.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "EFBBBF"


def landing_lines_from_files(spark: SparkSession, root: str, folder: str = "landing", glob: str = "*",
                             line_end: str = "\n") -> DataFrame:
    """Every line of every file below ``root/folder`` (recursively, names matching ``glob``).

    Returns ``file_name`` relative to ``root`` (e.g. ``landing/orders/orders_00.csv``), ``line_no`` from 1 and
    ``line``, the bytes before the line's end. Only ``line_end`` ends a line (``"\\r\\n"`` for files from Windows);
    other carriage returns and line feeds, NULs and bytes that are not UTF-8 stay. The reader drops a byte-order mark; a file whose lines lack bytes of its size gets it back. A file
    that holds nothing but the mark gives no line.
    """
    base = f"{root.rstrip('/')}/{folder}"
    read = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", line_end)
            .text(base))
    # Rows of one split follow each other, so their ids do too.
    # The path is a URI, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = read.select(path.alias("path"), F.col("_metadata.file_size").alias("file_size"),
                        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("id"),
                        F.col("value").cast("binary").alias("line"))
    splits = lines.groupBy("path", "split").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"), F.first("file_size").alias("file_size"),
        F.sum(F.octet_length("line") + F.lit(len(line_end)).cast("long")).alias("n_bytes"))
    whole = Window.partitionBy("path")
    before = whole.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("path", "split", "first_id", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                           (F.sum("n_bytes").over(whole) < F.col("file_size")).alias("marked"))
    line_no = F.col("before") + F.col("id") - F.col("first_id") + 1
    anchor = urlparse(base).path.rstrip("/") + "/"
    relative = F.concat(F.lit(f"{folder}/"), F.substring("path", F.locate(anchor, F.col("path")) + len(anchor), F.lit(1 << 30)))
    line = F.when(F.col("marked") & (line_no == 1), F.concat(F.unhex(F.lit(_BYTE_ORDER_MARK)), "line")).otherwise(F.col("line"))
    return lines.join(splits, ["path", "split"], "left").select(
        relative.alias("file_name"), line_no.alias("line_no"), line.alias("line"))
