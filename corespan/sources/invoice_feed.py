"""Order-line text -> typed transaction rows, with a quarantine for bad lines.

A raw line has eight comma-separated fields and no quoting:
``transaction,product,description,quantity,yyyy-MM-dd H:mm,price,customer,country``.
A line is accepted when it has exactly eight fields and both the quantity and
the customer are integers (blanks around them and leading zeros allowed).  A
bad date or price does not reject the line; the value becomes null.  Text
fields are kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corespan.functions.parsing import decimal_value, integer_value, invoice_time

TRANSACTION_COLUMNS = [
    "transaction_id", "product_id", "description", "quantity",
    "invoice_ts", "unit_price", "customer_id", "country",
]

REJECT_REASONS = ("field_count", "quantity", "customer")


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def with_reject_reason(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_fields`` (the split line) and ``reason``: the first failing check, or null."""
    fields = _fields(F.col(line_col))
    df = lines.withColumn("_fields", fields)
    f = F.col("_fields")
    reason = (
        F.when(F.size(f) != 8, F.lit("field_count"))
        .when(integer_value(F.get(f, 3)).isNull(), F.lit("quantity"))
        .when(integer_value(F.get(f, 6)).isNull(), F.lit("customer"))
    )
    return df.withColumn("reason", reason)


def _typed(f: Column) -> list[Column]:
    return [
        F.get(f, 0).alias("transaction_id"),
        F.get(f, 1).alias("product_id"),
        F.get(f, 2).alias("description"),
        integer_value(F.get(f, 3)).alias("quantity"),
        invoice_time(F.get(f, 4)).alias("invoice_ts"),
        decimal_value(F.get(f, 5)).alias("unit_price"),
        integer_value(F.get(f, 6)).alias("customer_id"),
        F.get(f, 7).alias("country"),
    ]


def parse_invoice_lines(lines: DataFrame, on_error: str = "quarantine",
                        id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Typed rows for the accepted lines, keyed by ``id_col``.

    ``on_error='quarantine'`` drops bad lines (see :func:`invoice_rejects`);
    ``on_error='fail'`` makes the job fail at the first bad line instead.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    df = with_reject_reason(lines, line_col)
    if on_error == "fail":
        guard = F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("invalid order line "), F.col(id_col).cast("string"),
                                   F.lit(": "), F.col("reason"))),
        )
        df = df.withColumn("_guard", guard)
        typed = df.select(F.col(id_col), *_typed(F.col("_fields")), F.col("_guard"))
        return typed.filter(F.col("_guard").isNull()).drop("_guard")
    return df.filter(F.col("reason").isNull()).select(F.col(id_col), *_typed(F.col("_fields")))


def invoice_rejects(lines: DataFrame, id_col: str = "line_id", line_col: str = "line",
                    keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Every line that cannot become a transaction row, with the first failing check."""
    df = with_reject_reason(lines, line_col)
    return df.filter(F.col("reason").isNotNull()).select(id_col, *keep, "reason")
