"""Customer dimension: sound type-2 history and the literal two-run model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zestline.operators.history import apply_run, build_history, literal_history
from zestline.plans.datasets import CUSTOMER_TRACKED, LINEAGE_TEXT

KEY = "customer_id"
# Order of a customer's rows within one delivery day.
WITHIN_RUN_ORDER = ["generation_date", "batch_number", "source_file", "source_row"]
HISTORY_COLUMNS = [KEY, *CUSTOMER_TRACKED, *LINEAGE_TEXT, "valid_from", "valid_to", "is_current"]

# The two run instants of the literal model, and the load date
# (folder text) that separates the first run's deliveries from the second's.
LITERAL_FIRST_RUN = "2024-01-01 00:00:00"
LITERAL_SECOND_RUN = "2026-01-01 00:00:00"
LITERAL_SPLIT_LOAD_DATE = "20240101"


def customer_history(clean_customers: DataFrame) -> DataFrame:
    """One row per customer version; each delivery day is one run stamped with its load date."""
    return build_history(clean_customers, KEY, CUSTOMER_TRACKED, run="load_date",
                         order=WITHIN_RUN_ORDER, lineage=LINEAGE_TEXT).select(*HISTORY_COLUMNS)


def apply_customer_run(history: DataFrame | None, day_rows: DataFrame, as_of) -> DataFrame:
    """Apply one delivery day's cleaned customer rows to a stored history."""
    return apply_run(history, day_rows, KEY, CUSTOMER_TRACKED, WITHIN_RUN_ORDER, LINEAGE_TEXT,
                     as_of).select(*HISTORY_COLUMNS)


def customer_history_literal(first_clean: DataFrame, second_clean: DataFrame) -> DataFrame:
    """The literal model over two runs, defects kept (see :func:`literal_history`)."""
    t1 = F.lit(LITERAL_FIRST_RUN).cast("timestamp_ntz")
    t2 = F.lit(LITERAL_SECOND_RUN).cast("timestamp_ntz")
    return literal_history(first_clean, second_clean, KEY, CUSTOMER_TRACKED, LINEAGE_TEXT, t1, t2).select(
        *HISTORY_COLUMNS)


def current_customers(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))
