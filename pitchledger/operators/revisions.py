"""Revision history of match results with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.scaling.scratch import materialize
from pitchledger.scaling.windows import with_row_number, with_lookback_columns
from pitchledger.schema import DETAIL_COLUMNS, MATCH_KEY, MESSAGE_ORDER


def revision_history(results: DataFrame) -> DataFrame:
    """Return one row per result message that differs from the previous one for the same match.

    `valid_to` is the start of the next revision, and null for the current one.
    """
    details = F.struct(*DETAIL_COLUMNS)
    messages = materialize(
        results.select(*MATCH_KEY, *MESSAGE_ORDER, *DETAIL_COLUMNS).distinct()
    )
    lagged = with_lookback_columns(
        messages,
        MATCH_KEY,
        MESSAGE_ORDER,
        1,
        lambda window: {"before": F.lag(details).over(window)},
    )
    changes = materialize(
        lagged.filter(~details.eqNullSafe(F.col("before"))).drop("before")
    )
    revisions = with_row_number(
        changes, MATCH_KEY, MESSAGE_ORDER, "revision_no"
    ).select(
        *MATCH_KEY,
        F.col("revision_no").cast("int"),
        "message_id",
        *DETAIL_COLUMNS,
        F.col("sent_at").alias("valid_from"),
    )
    revisions = materialize(revisions)

    # Each revision closes the previous one's interval. The join key is unique, so there is no skew.
    end_times = revisions.filter(F.col("revision_no") > 1).select(
        *MATCH_KEY,
        (F.col("revision_no") - 1).alias("revision_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return revisions.join(end_times, [*MATCH_KEY, "revision_no"], "left")
