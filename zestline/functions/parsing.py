"""Text-to-type parsing for delivered values.

Every parser is a Column expression built from regular expressions and
``try_make_timestamp_ntz``, so it stays in generated JVM code and turns bad text
into NULL instead of failing the job (ANSI mode raises on bad casts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Timestamp layouts a sale date is delivered in, tried in this order:
# yyyy-MM-dd HH:mm:ss, yyyy-MM-dd'T'HH:mm:ss, yyyy-MM-dd, yyyyMMdd,
# MM/dd/yyyy HH:mm:ss, MM/dd/yyyy. Each is (whole-text shape, 1-based start of
# year, month, day, hour, minute, second; None where the layout has no field).
SALE_TIME_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z", (1, 6, 9, 12, 15, 18)),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\d\z", (1, 6, 9, 12, 15, 18)),
    (r"^\d{4}-\d{2}-\d{2}\z", (1, 6, 9, None, None, None)),
    (r"^\d{8}\z", (1, 5, 7, None, None, None)),
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:[0-5]\d\z", (7, 1, 4, 12, 15, 18)),
    (r"^\d{2}/\d{2}/\d{4}\z", (7, 1, 4, None, None, None)),
]

# Date layouts of the load and generation dates, tried in this order:
# yyyyMMdd, yyyy-MM-dd, MM/dd/yyyy.
LINEAGE_DATE_LAYOUTS = [
    (r"^\d{8}\z", (1, 5, 7, None, None, None)),
    (r"^\d{4}-\d{2}-\d{2}\z", (1, 6, 9, None, None, None)),
    (r"^\d{2}/\d{2}/\d{4}\z", (7, 1, 4, None, None, None)),
]


def _fields_at(text: Column, starts) -> Column:
    """TIMESTAMP_NTZ from fixed-position digit fields; an impossible date or time gives NULL."""
    def field(start, length):
        if start is None:
            return F.lit(0)
        return F.substring(text, start, length).cast("int")

    y, mo, d, h, mi, sec = starts
    return F.try_make_timestamp_ntz(
        F.nullif(field(y, 4), F.lit(0)), field(mo, 2), field(d, 2), field(h, 2), field(mi, 2), field(sec, 2).cast("decimal(16,6)"))


def parse_timestamp(col: Column | str, layouts=SALE_TIME_LAYOUTS) -> Column:
    """Parse text with the first layout whose shape matches the whole text.

    Shapes are fixed-width, so each branch reads its fields by position: one
    pattern test per layout tried and no string rewriting.
    """
    text = F.col(col) if isinstance(col, str) else col
    expr = None
    for pattern, starts in layouts:
        value = _fields_at(text, starts)
        expr = F.when(text.rlike(pattern), value) if expr is None else expr.when(text.rlike(pattern), value)
    return expr


def parse_sale_time(col: Column | str) -> Column:
    """A sale's ``transaction_date`` text as TIMESTAMP_NTZ, or NULL."""
    return parse_timestamp(col, SALE_TIME_LAYOUTS)


def parse_lineage_date(col: Column | str) -> Column:
    """A ``load_date`` or ``generation_date`` text as TIMESTAMP_NTZ, or NULL."""
    return parse_timestamp(col, LINEAGE_DATE_LAYOUTS)


def parse_batch(col: Column | str) -> Column:
    """``batch_number`` text as BIGINT: its value when only digits, else 1."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.rlike(r"^\d+\z"), F.coalesce(text.try_cast("bigint"), F.lit(1))).otherwise(F.lit(1)).cast("bigint")


LINEAGE_COLUMNS = ["load_date", "generation_date", "batch_number", "source_file"]


def parse_text_columns(df, parsers: dict):
    """Apply each column's parser where the column is text; typed columns stay as they are."""
    return df.withColumns({name: parser(name) for name, parser in parsers.items()
                           if isinstance(df.schema[name].dataType, StringType)})


def typed_lineage(df):
    """Replace the text lineage columns of a bronze table with typed ones."""
    return parse_text_columns(df, {
        "load_date": parse_lineage_date,
        "generation_date": parse_lineage_date,
        "batch_number": parse_batch,
    })


# What decides which of two deliveries came later, in this order.
ARRIVAL_COLUMNS = [*LINEAGE_COLUMNS, "source_row"]


def arrival_struct(*extra: str) -> Column:
    """Arrival order as one comparable value: typed load and generation dates,
    batch, file and line, then any extra columns. NULL sorts lowest."""
    return F.struct(*[F.col(c) for c in [*ARRIVAL_COLUMNS, *extra]])
