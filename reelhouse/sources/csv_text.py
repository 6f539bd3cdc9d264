"""CSV files with exact quoting and line ends, for tools other than Spark.

Spark's own CSV writer quotes by rules of its own and changes line ends inside
quoted cells. Here every line is put together by expressions and written as
text, so each byte is known: cells are parted by commas, lines end in CR LF,
and a cell is quoted only if it is empty text or holds a comma, a quote or a
line end. NULL is an empty cell without quotes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

_POSITION_BITS = (1 << 33) - 1


class Written(NamedTuple):
    """Data rows of a set of files, their quoted cells, and their bytes with line ends."""

    rows: int
    quoted_cells: int
    bytes: int


def plain_decimal(value: Column) -> Column:
    """A DOUBLE without exponent, in the fewest digits that read back the same, one of them after the point."""
    text = F.regexp_replace(value.cast("string"), "^-", "")
    digits = F.regexp_replace(F.substring_index(text, "E", 1), r"\.0?\z|\.", "")
    power = F.substring_index(text, "E", -1).cast("int")
    whole = power + 1
    large = F.when(F.length(digits) <= whole, F.concat(F.rpad(digits, whole, "0"), F.lit(".0"))).otherwise(
        F.concat(digits.substr(F.lit(1), whole), F.lit("."), digits.substr(whole + 1, F.length(digits)))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)
    plain = F.when(~text.contains("E"), text).when(power >= 0, large).otherwise(small)
    return F.when(value < 0, F.concat(F.lit("-"), plain)).otherwise(plain)


def write_crlf_csv(df: DataFrame, path: str) -> Written:
    """Write ``df`` to a new folder of headed CSV files and report what was written.

    Every file starts with a line of column names, which are not counted. A
    table without rows gives one file of nothing else.
    """
    cells = [plain_decimal(F.col(f.name)) if f.dataType.typeName() == "double" else F.col(f.name).cast("string") for f in df.schema]
    quoted = [(cell == "") | cell.rlike('[,"\r\n]') for cell in cells]
    shown = [
        F.when(cell.isNull(), F.lit("")).when(quote, F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(cell)
        for cell, quote in zip(cells, quoted)
    ]
    marks = sum((F.coalesce(quote, F.lit(False)).cast("bigint") for quote in quoted), F.lit(0).cast("bigint"))
    lines = df.select(F.concat_ws(",", *shown).alias("line"), marks.alias("quoted"))

    seen = Observation()
    lines = lines.observe(seen, F.count(F.lit(1)).alias("rows"), F.sum("quoted").alias("quoted"), F.sum(F.octet_length("line") + 2).alias("bytes"))
    header = ",".join(df.columns)
    # A task writes its rows to one file, so the first of them brings the header along.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS)) == 0
    text = lines.select(F.when(first, F.concat(F.lit(header + "\r\n"), F.col("line"))).otherwise(F.col("line")).alias("value"))
    text.write.option("lineSep", "\r\n").text(path)
    found = seen.get
    if not found["rows"]:
        df.sparkSession.createDataFrame([(header,)], "value string").coalesce(1).write.mode("append").option("lineSep", "\r\n").text(path)
    return Written(found["rows"], found["quoted"] or 0, found["bytes"] or 0)
