"""CSV records of files that are read in many tasks.

Spark deals a large file out in blocks.  A block can begin within a quoted field,
and nothing in it tells how many lines came before.  So every task follows its
lines under both assumptions, outside and inside of quotes, and reports where each
would leave off.  Put in order, these short reports tell every block how it really
begins and with which line number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DELIMITERS = ";,"

#: The rest of a quoted field, to its closing quote.
_CLOSING = re.compile(rb'[^"]*+(?:""[^"]*+)*+"(?!")')
#: A quote that opens a field, by delimiter.
_OPENING = {d: re.compile(rb'(?:^|%s)"' % re.escape(d.encode())) for d in DELIMITERS}


def ends_quoted(line: bytes, delimiter: str, quoted: bool) -> bool:
    """Whether a quoted field is open after ``line``, if one was (``quoted``) or was
    not before it.  Quotes within an unquoted field are ordinary characters."""
    at = 0
    while True:
        if quoted:
            closing = _CLOSING.match(line, at)
            if not closing:
                return True
            at = closing.end()
        # "^" holds at the line's start alone, not where the search begins.
        opening = _OPENING[delimiter].search(line, at)
        if not opening:
            return False
        at, quoted = opening.end(), True


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of every block and add the state before each line, for
    either delimiter (bits 0-1: ";", 2-3: ",") and either state at the start."""
    cases = [(d, q) for d in DELIMITERS for q in (False, True)]
    block, number, state = None, 0, [q for _, q in cases]
    for b in batches:
        numbers, before, after = [], [], []
        for path, start, line in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2).to_pylist()):
            if block != (path, start):
                block, number, state = (path, start), 0, [q for _, q in cases]
            numbers.append(number)
            before.append(sum(q << i for i, q in enumerate(state)))
            if b'"' in line:
                state = [ends_quoted(line, d, q) for (d, _), q in zip(cases, state)]
            after.append(sum(q << i for i, q in enumerate(state)))
            number += 1
        columns = [*b.columns, pa.array(numbers, pa.int64()), pa.array(before, pa.int32()), pa.array(after, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, names=["path", "start", "line", "number", "before", "after"])


def csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """(path, delimiter, line_no, record) of every CSV record of all files below
    ``folder``, as bytes; ``line_no`` is the line it starts on, from 1.

    The header line decides the delimiter: ``;`` when it holds one, else ``,``.
    Blank lines outside of quotes are left out, but counted.  ``path`` is as
    Spark gives it.  Lines are scanned twice, which costs less than storing them.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    placed = text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("line"))
    lines = placed.mapInArrow(_follow, "path string, start long, line binary, number long, before int, after int")

    last = F.max_by("after", "number").alias("after")
    semicolon = F.max(F.when((F.col("start") == 0) & (F.col("number") == 0), F.instr(F.decode("line", "ISO-8859-1"), ";") > 0)).alias("semicolon")
    blocks = lines.groupBy("path", "start").agg(F.count("*").alias("lines"), last, semicolon)
    # A file has few blocks, so their order is one short list.
    listed = blocks.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("start", "lines", "after"))).alias("blocks"), F.when(F.max("semicolon"), 0).otherwise(2).alias("shift")
    )

    def onward(held, block):
        state = F.expr("CAST(shift AS INT)") + held["quoted"]
        open_ = F.call_function("getbit", block["after"], state)
        return F.struct((held["lines"] + block["lines"]).alias("lines"), open_.cast("int").alias("quoted"))

    begin = F.struct(F.lit(0).cast("long").alias("lines"), F.lit(0).alias("quoted"))
    known = listed.select("path", "shift", F.posexplode("blocks").alias("place", "block"), "blocks").select(
        "path", "shift", "block.start", F.aggregate(F.slice("blocks", F.lit(1), F.col("place")), begin, onward).alias("begin")
    )
    numbered = lines.join(known, ["path", "start"]).select(
        "path",
        "start",
        F.when(F.col("shift") == 0, ";").otherwise(",").alias("delimiter"),
        (F.col("begin.lines") + F.col("number") + 1).alias("line_no"),
        "line",
        F.call_function("getbit", F.col("before"), F.col("shift") + F.col("begin.quoted")).alias("inside"),
        F.call_function("getbit", F.col("after"), F.col("shift") + F.col("begin.quoted")).alias("open"),
    )
    whole = numbered.where("inside = 0 and open = 0").select("path", "delimiter", "line_no", F.col("line").alias("record"))
    # Only records over several lines are put together; each begins where no field was
    # open, in the same block or in the last one before that has such a line.
    parts = numbered.where("inside = 1 or open = 1")
    begins = F.when(F.col("inside") == 0, F.col("line_no"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.groupBy("path", "start").agg(F.max(begins).alias("last")).select("path", "start", F.max("last").over(earlier).alias("carried"))
    own = F.max(begins).over(Window.partitionBy("path", "start").orderBy("line_no"))
    parts = parts.withColumn("own", own).join(carried, ["path", "start"]).withColumn("first", F.coalesce("own", "carried"))
    joined = parts.groupBy("path", "delimiter", "first").agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    latin = F.transform("parts", lambda p: F.decode(p["line"], "ISO-8859-1"))
    joined = joined.select("path", "delimiter", F.col("first").alias("line_no"), F.encode(F.array_join(latin, "\n"), "ISO-8859-1").alias("record"))
    return whole.unionByName(joined).where(~F.col("record").isin(bytearray(b""), bytearray(b"\r")))
