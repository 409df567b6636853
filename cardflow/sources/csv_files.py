"""Read CSV files of any size as (file, line number, record text) rows.

A large file is read in splits by many tasks, and a split may begin inside a
quoted field that runs over several lines. So each line is judged twice: where
would it end if it began outside quotes, and where if it began inside? A prefix
scan over the lines of each split, and one over the splits of each file, then
give every line's true beginning. Where a file is cut never matters.

Lines outside quotes are records as they stand; only lines of longer records
are gathered, one small group for each. The rows feed
``cardflow.operators.csv_text.lines_to_records`` and the CSV load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.operators.sequences import prior_max

# A field and its comma. A quote inside an unquoted field, or after a closing quote, is plain text.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_QUOTED}"[^,]*+|[^",][^,]*+|),'
# Whole fields, then a quoted one without its end.
_LEFT_OPEN = rf"^(?:{_FIELD})*+{_QUOTED}\z"

_SPLIT = ["src_file", "split"]


def _left_open(line: Column) -> Column:
    """Whether ``line``, begun outside quotes, ends inside them."""
    return F.contains(line, F.lit('"')) & line.rlike(_LEFT_OPEN)


def _with_start(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``from_outside`` and ``from_inside``: does a row begin inside quotes if its key's first row begins outside, or inside?

    ``opens`` and ``stays`` say whether a row ends inside if it begins outside,
    or inside. If they differ from one another, a row keeps the state or flips
    it; if they are equal, what was before no longer matters.
    """
    through = Window.partitionBy(*keys).orderBy(order)
    before = through.rowsBetween(Window.unboundedPreceding, -1)
    flip = (F.col("opens") & ~F.col("stays")).cast("long")
    rows = rows.withColumn("_flips", F.sum(flip).over(through.rowsBetween(Window.unboundedPreceding, 0)))
    known = F.when(F.col("opens") == F.col("stays"), F.struct(order, (F.col("opens").cast("long") + F.col("_flips")).alias("state")))
    rows = rows.withColumn("_known", F.max(known).over(before)["state"]).withColumn("_flips", F.col("_flips") - flip)
    inside = [(F.coalesce("_known", F.lit(start)) + F.col("_flips")) % 2 == 1 for start in (0, 1)]
    return rows.withColumns({"from_outside": inside[0], "from_inside": inside[1]}).drop("_flips", "_known")


def _end(start: str) -> Column:
    return F.when(F.col(start), F.col("stays")).otherwise(F.col("opens"))


def _numbered_lines(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Every line with its number, and whether it begins and ends inside quotes."""
    lines = spark.read.text(path, lineSep="\n", pathGlobFilter=glob).select(
        F.col("_metadata.file_name").alias("src_file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )
    # A quote put before a line has the same effect as one left open in an earlier line.
    stays = ~F.contains("line", F.lit('"')) | _left_open(F.concat(F.lit('"'), "line"))
    lines = _with_start(lines.withColumn("opens", _left_open(F.col("line"))).withColumn("stays", stays), _SPLIT, "at")
    splits = lines.groupBy(*_SPLIT).agg(
        F.count("*").alias("lines"), F.max_by(_end("from_outside"), "at").alias("opens"), F.max_by(_end("from_inside"), "at").alias("stays")
    )
    earlier = Window.partitionBy("src_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = _with_start(splits, ["src_file"], "split").select(
        *_SPLIT, F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"), F.col("from_outside").alias("split_inside")
    )
    lines = lines.join(starts, _SPLIT).withColumn("begins_inside", F.when(F.col("split_inside"), F.col("from_inside")).otherwise(F.col("from_outside")))
    place = F.row_number().over(Window.partitionBy(*_SPLIT).orderBy("at"))
    return lines.select(*_SPLIT, (F.col("before") + place).alias("line_no"), "line", "begins_inside", _end("begins_inside").alias("ends_inside"))


def read_csv_records(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """``src_file`` (file name), ``line_no`` (of the record's first line, from 1) and ``line`` (its whole text) for every record of every file.

    A record left open at the end of its file is returned as it is.
    """
    lines = _numbered_lines(spark, path, glob)
    longer = F.col("begins_inside") | F.col("ends_inside")
    parts = prior_max(
        lines.where(longer).withColumn("first", F.when(~F.col("begins_inside"), F.col("line_no"))),
        ["src_file"], F.col("split"), ["line_no"], "first", "open",
    )
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n")
    joined = parts.groupBy("src_file", F.coalesce("first", "open").alias("line_no")).agg(text.alias("line"))
    return lines.where(~longer).select("src_file", "line_no", "line").union(joined)
