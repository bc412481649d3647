"""Parallel CSV record reader that handles quoted newlines and malformed lines.

Files are split across tasks at line feeds. A multiline record must run from one line with an odd
quote count to the next such line, and each line's field count can be computed independently. Each
such *span* is therefore validated by aggregation, and lines are collected only for valid records.
As a result, an unbalanced quote corrupts a single line rather than the rest of the file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayframe.functions.csv_fields import split_record
from assayframe.operators.ordering import running_total
from assayframe.operators.partitioning import lookup_join
from assayframe.sources.scratch import materialize

# (segment offset, is_odd) for the opening line, interior lines and closing line of a span.
_SPAN_PARTS = ((0, True), (0, False), (1, True))


def read_records(
    spark: SparkSession, path: str, fields: int, crlf: bool = False
) -> DataFrame:
    """Read the records under `path` as `file`, `first_line` (1-based), `line_count` and `csv_text`.

    Each record starts at the first unconsumed line and spans the lines that form exactly `fields`
    correctly quoted fields. If no such sequence exists, that line is returned on its own. With
    `crlf`, a trailing carriage return is stripped from each record.
    """

    def strip_trailing_cr(text: Column) -> Column:
        return F.regexp_replace(text, r"\r\z", "") if crlf else text

    lines_df = _read_numbered_lines(spark, path)
    spans_df = _find_multiline_records(
        lines_df.withColumn("text", strip_trailing_cr(F.col("text"))), fields
    )
    part_keys = F.array(
        *[
            _span_part_key(F.col("segment") + offset, F.lit(is_odd))
            for offset, is_odd in _SPAN_PARTS
        ]
    )
    span_lookup_df = spans_df.select(F.explode(part_keys).alias("part"), "first_line")
    keyed_df = lines_df.withColumn(
        "part", _span_part_key(F.col("segment"), F.col("is_odd"))
    )
    joined_df = lookup_join(keyed_df, span_lookup_df, "part", "left", ["line"])

    single_line_df = joined_df.filter(F.isnull("first_line")).select(
        "file", "line", F.lit(1), "text"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "text")))
    multiline_df = (
        joined_df.filter(F.isnotnull("first_line"))
        .groupBy("file", "first_line")
        .agg(F.count("*"), F.array_join(sorted_lines["text"], "\n"))
        .toDF("file", "first_line", "line_count", "csv_text")
    )
    return multiline_df.union(single_line_df).withColumn(
        "csv_text", strip_trailing_cr(F.col("csv_text"))
    )


def _span_part_key(segment: Column, is_odd: Column) -> Column:
    return F.struct("file", segment.alias("segment"), is_odd.alias("is_odd"))


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a per-file `line` number and `segment` (running count of odd-quote lines).

    Both are computed within each file block, then offset by the totals of the preceding blocks.
    """
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace(F.col("value"), F.lit('"'))
    )
    raw_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("order"),
        F.col("value").alias("text"),
        (quote_count % 2 == 1).alias("is_odd"),
    )
    block_window = Window.partitionBy("file", "block").orderBy("order")
    numbered_df = raw_df.withColumns(
        {
            "line": F.count("*").over(block_window),
            "segment": F.count_if("is_odd").over(block_window),
        }
    )
    numbered_df = materialize(numbered_df.drop("order"), "csv-lines")

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_exprs = [
        F.zeroifnull(F.sum(F.max(name)).over(preceding_window)).alias(f"{name}s")
        for name in ("line", "segment")
    ]
    offsets_df = materialize(
        numbered_df.groupBy("file", "block").agg(*offset_exprs), "csv-blocks"
    )
    return numbered_df.join(offsets_df, ["file", "block"]).selectExpr(
        "file",
        "lines + line AS line",
        "segments + segment AS segment",
        "is_odd",
        "text",
    )


def _find_multiline_records(lines_df: DataFrame, fields: int) -> DataFrame:
    """Return the `file`, `segment` and `first_line` of each span that forms a valid record."""

    def count_delimiters(segment: Column, prefix: str, suffix: str) -> Column:
        """Pair `segment` with the line's delimiter count, after padding it to balance quotes."""
        split_fields = split_record(F.concat(F.lit(prefix), "text", F.lit(suffix)))
        return F.struct(
            segment.alias("segment"), (F.array_size(split_fields) - 1).alias("commas")
        )

    segment = F.col("segment")
    boundary_counts = F.array(
        count_delimiters(segment, "", '"'), count_delimiters(segment - 1, '"', "")
    )
    delimiter_counts = F.when(F.col("is_odd"), boundary_counts).otherwise(
        F.array(count_delimiters(segment, '"', '"'))
    )
    is_complete = (F.count_if("is_odd") == 2) & (F.count("commas") == F.count("*"))
    field_count = F.when(is_complete, F.sum("commas") + 1)
    well_formed_df = (
        lines_df.filter(segment > 0)
        .select("file", "line", "is_odd", F.inline(delimiter_counts))
        .groupBy("file", "segment")
        .agg(F.min("line").alias("first_line"), field_count.alias("fields"))
        .filter(F.col("fields") == fields)
    )

    # Consecutive spans overlap by one line, so keep every other span in each chain.
    ranked_df = running_total(
        materialize(well_formed_df, "csv-spans"), "file", ["segment"], F.lit(1)
    )
    chained_df = ranked_df.withColumn(
        "chain", F.struct("file", segment - F.col("weight_before"))
    )
    chain_starts_df = chained_df.groupBy("chain").agg(F.min("segment").alias("head"))
    joined_df = lookup_join(chained_df, chain_starts_df, "chain", spread_by=["segment"])
    records_df = joined_df.filter((segment - F.col("head")) % 2 == 0)
    return materialize(
        records_df.select("file", "segment", "first_line"), "csv-records"
    )
