"""Tab-separated files whose fields may be quoted and so hold tabs, quotes and
line breaks.

A line break ends a record only outside quotes, and whether a place is inside
quotes depends on all quotes before it in the file.  Spark's own reader
therefore reads such a file in one task.  Here a first pass counts the quotes of
every split; the running total tells how each split begins, and a second pass
then reads all splits side by side.  Only the records that cross the edge of a
split are put together in a shuffle.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkeep.session import new_folder
from reelkeep.sources.lines import SPLIT, header_of, header_positions, join_splits, split_lines

# Records that a task gathers before it hands them on.
FRAME_ROWS = 10_000


def _split_summary(lines: DataFrame) -> DataFrame:
    """Per split: its quotes, and the records that end in it if it begins outside
    (``_ends0``) or inside (``_ends1``) quotes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        quotes: dict[tuple, int] = {}
        for batch in batches:
            for split, part in batch.groupby(SPLIT, sort=False):
                total = quotes.get(split, 0) + part["_quotes"].to_numpy().cumsum()
                quotes[split] = int(total[-1])
                inside = int((total % 2).sum())
                yield pd.DataFrame([(*split, int(part["_quotes"].sum()), len(total) - inside, inside)],
                                   columns=[*SPLIT, "_quotes", "_ends0", "_ends1"])

    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    schema = "_file string, _block long, _quotes long, _ends0 long, _ends1 long"
    return (lines.select(*SPLIT, quotes.cast("long").alias("_quotes")).mapInPandas(count, schema)
            .groupBy(*SPLIT).agg(*[F.sum(c).alias(c) for c in ("_quotes", "_ends0", "_ends1")]))


def _split_starts(summary: DataFrame) -> DataFrame:
    """Per split: whether it begins inside quotes, and how many records end before it."""
    # Both windows see one row per split.
    earlier = Window.unboundedPreceding, -1
    quotes = F.coalesce(F.sum("_quotes").over(Window.partitionBy("_file").orderBy("_block").rowsBetween(*earlier)),
                        F.lit(0))
    in_file = F.sum("_quotes").over(Window.partitionBy("_file"))
    unclosed = F.raise_error(F.concat("_file", F.lit(" ends inside quotes")))
    opened = summary.withColumn("_inside", F.when(in_file % 2 == 0, quotes % 2 == 1).otherwise(unclosed))
    ends = F.when(F.col("_inside"), F.col("_ends1")).otherwise(F.col("_ends0"))
    before = F.sum(ends).over(Window.orderBy(*SPLIT).rowsBetween(*earlier))
    # Every file begins with a header, which is no record of the feed.
    files = F.dense_rank().over(Window.orderBy("_file"))
    return opened.select(*SPLIT, "_inside", (F.coalesce(before, F.lit(0)) - files + 1).alias("_before"))


def _pieces(lines: DataFrame) -> DataFrame:
    """Records by number, put together within a split; ``whole`` is false for the
    pieces of a record that a split's edge cuts."""
    columns = ["line_no", "place", "whole", "text"]

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, out, held = None, [], []
        inside = cut = header = False
        number = 0
        for batch in batches:
            rows = zip(*[batch[c] for c in (*SPLIT, "_inside", "_before", "value")])
            for file, block, begins_inside, before, value in rows:
                if (file, block) != split:
                    if held:
                        out.append((number, split[1], False, "\n".join(held)))
                    split, held, inside, cut, number = (file, block), [], begins_inside, begins_inside, before
                    header = block == 0
                held.append(value)
                inside ^= value.count('"') % 2 == 1
                if not inside:
                    if not header:
                        out.append((number, block, not cut, "\n".join(held)))
                    number, held, cut, header = number + 1, [], False, False
                if len(out) >= FRAME_ROWS:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
        if held:
            out.append((number, split[1], False, "\n".join(held)))
        yield pd.DataFrame(out, columns=columns)

    return lines.mapInPandas(gather, "line_no long, place long, whole boolean, text string")


def read_quoted_tsv(spark: SparkSession, paths: str | Iterable[str], columns: Iterable[str],
                    required: Iterable[str] = ()) -> DataFrame:
    """Read quoted tab-separated files with a header line each, binding columns by
    header name and numbering records from 1 across the files in name order.

    Quotes enclose a field or stand doubled inside one.  All else is kept exactly,
    line breaks and edge white space included; an empty field is empty text, quoted
    or not.  A field that a short record lacks, or a column that the header lacks,
    is null; a ``required`` column that the header lacks is an error.

    Records put together from lines are stored once in the session's shared
    scratch folder, from which the result is read."""
    lines = split_lines(spark, paths, only_line_feeds=True)
    columns = list(columns)
    header = header_of(spark, sorted(lines.inputFiles()))
    names = columns if header is None else next(csv.reader([header], delimiter="\t"), [])
    at = header_positions(names, columns, required)
    pieces = _pieces(join_splits(lines, _split_starts(_split_summary(lines)), in_order=True))
    path = new_folder(spark, "quoted-records")
    pieces.write.partitionBy("whole").parquet(path)
    stored = spark.read.schema(pieces.schema).parquet(path)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))),
                                    lambda piece: piece["text"]), "\n")
    # Few records are cut, and one has at most as many pieces as splits it crosses.
    joined = stored.where(~F.col("whole")).groupBy("line_no").agg(text.alias("text"))
    records = stored.where("whole").select("line_no", "text").unionByName(joined)

    def fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            rows = [next(csv.reader([text], delimiter="\t"), None) or [""] for text in batch["text"]]
            yield pd.DataFrame({"line_no": batch["line_no"]} | {
                c: [row[at[c]] if c in at and at[c] < len(row) else None for row in rows] for c in columns})

    return records.mapInPandas(fields, "line_no long, " + ", ".join(f"`{c}` string" for c in columns))
