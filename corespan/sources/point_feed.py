"""Point-file lines -> typed points of the file's own dimension.

A file's dimension is the integer after the last ``-d`` in its name.  A line is
a point when it splits at commas into exactly that many fields, each a finite
decimal number once surrounding blanks are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corespan.functions.parsing import DECIMAL_NUMBER, strip_blanks

DIMENSION_IN_NAME = r"^.*-d([0-9]+)"


def file_dimension(file_col: str = "file_name"):
    return F.regexp_extract(F.col(file_col), DIMENSION_IN_NAME, 1).try_cast("int")


def _checked(lines: DataFrame, file_col: str, line_col: str) -> DataFrame:
    fields = F.split(F.col(line_col), ",", -1)
    df = lines.select("*", file_dimension(file_col).alias("dims"), fields.alias("_fields"))
    values = F.transform(F.col("_fields"), lambda x: F.when(strip_blanks(x).rlike(DECIMAL_NUMBER),
                                                            strip_blanks(x).try_cast("double")))
    df = df.withColumn("_vec", values)
    finite = F.forall(F.col("_vec"), lambda v: v.isNotNull() & (F.abs(v) != F.lit(float("inf"))))
    reason = (
        F.when(F.col("dims").isNull() | (F.size("_fields") != F.col("dims")), F.lit("dimension"))
        .when(~finite, F.lit("value"))
    )
    return df.withColumn("reason", reason)


def parse_point_lines(lines: DataFrame, file_col: str = "file_name", line_col: str = "line",
                      number_col: str = "line_no") -> DataFrame:
    """Valid lines as ``file_name, point_id (= line number), vec, weight = 1``."""
    df = _checked(lines, file_col, line_col)
    return df.filter(F.col("reason").isNull()).select(
        F.col(file_col).alias("file_name"),
        F.col(number_col).cast("long").alias("point_id"),
        F.col("_vec").alias("vec"),
        F.lit(1).cast("long").alias("weight"),
    )


def invalid_point_lines(lines: DataFrame, file_col: str = "file_name", line_col: str = "line",
                        number_col: str = "line_no", id_col: str = "line_id") -> DataFrame:
    """Every line that is not a valid point of its file: ``reason`` is 'dimension' or 'value'."""
    df = _checked(lines, file_col, line_col)
    return df.filter(F.col("reason").isNotNull()).select(
        F.col(id_col), F.col(file_col).alias("file_name"), F.col(number_col).alias("line_no"), "reason")
