"""Upsert a new download into the stored matches, and diff two downloads.

There are two merge strategies. `merge_by_outcome` includes the outcome in its merge key, so it
retains every outcome ever reported; `audit_merge` reports the resulting inconsistencies.
`merge_corrections` overwrites the older record with the newer one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.records import any_of, neutral_flag
from pitchledger.operators.importance import with_importance
from pitchledger.scaling.joins import plan_salted_join, salted_join
from pitchledger.scaling.windows import latest_per_key
from pitchledger.schema import DETAIL_COLUMNS, MATCH_SCHEMA, MATCH_KEY, OUTCOMES

OUTCOME_KEY = (*MATCH_KEY, "match_result")
MERGED_SCHEMA = {"action": "string", **MATCH_SCHEMA}


def merge_by_outcome(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert on date, teams and outcome; `action` is `inserted`, `updated` or `kept`.

    Incoming rows are deduplicated to the latest per key. A stored row is updated if a detail column
    differs and is non-null on both sides. An update overwrites all six detail columns, but
    preserves the row's id and derived columns.
    """
    flagged = stored.select(*MATCH_SCHEMA, F.lit(True).alias("is_stored"))
    latest = _get_latest_per_key(incoming, OUTCOME_KEY, "new")
    joined = salted_join(flagged, latest, OUTCOME_KEY, "full", spread_by=["row_id"])
    new, action = F.col("new"), F.col("action")
    has_changes = any_of(F.col(name) != new[name] for name in DETAIL_COLUMNS)
    with_action = joined.withColumn(
        "action",
        F.when(F.isnull("is_stored"), "inserted")
        .when(has_changes, "updated")
        .otherwise("kept"),
    )

    def merge_column(name: str) -> Column:
        use_new = action != "kept" if name in DETAIL_COLUMNS else action == "inserted"
        return F.when(use_new, new[name]).otherwise(F.col(name))

    merged_columns = {
        name: merge_column(name) for name in MATCH_SCHEMA if name not in OUTCOME_KEY
    }
    return with_action.withColumns(merged_columns).select(*MERGED_SCHEMA)


def merge_corrections(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert on date and teams; `action` is `inserted`, `updated`, `unchanged` or `kept`.

    Both inputs are deduplicated to the latest row per key. An incoming row overwrites the entire
    stored row.
    """
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(any_of(map(_changed, DETAIL_COLUMNS)), "updated")
        .otherwise("unchanged")
    )
    joined = _join_old_and_new(
        stored.select(*MATCH_SCHEMA), incoming.select(*MATCH_SCHEMA)
    )
    merged = joined.select(
        action.alias("action"), *MATCH_KEY, F.coalesce(new, old).alias("row")
    )
    return merged.select("action", *MATCH_KEY, "row.*").select(*MERGED_SCHEMA)


def compare_downloads(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the `added`, `removed` and `corrected` matches, with the changed detail columns."""
    diff_columns = ("row_id", *MATCH_KEY, *DETAIL_COLUMNS, "match_result")
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(any_of(map(_changed, DETAIL_COLUMNS)), "corrected")
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(_changed(name), name) for name in DETAIL_COLUMNS)
    )
    return (
        _join_old_and_new(previous.select(*diff_columns), current.select(*diff_columns))
        .withColumn("change", change_type)
        .dropna(subset="change")
        .select(
            *MATCH_KEY,
            "change",
            F.when(F.col("change") == "corrected", changed_columns).alias(
                "changed_columns"
            ),
            old["match_result"].alias("old_result"),
            new["match_result"].alias("new_result"),
        )
    )


def audit_merge(
    merged: DataFrame, incoming: DataFrame, weights: DataFrame
) -> DataFrame:
    """Audit the stored output of `merge_by_outcome`, returning one row per record and `finding`.

    - `stale_derived`: a derived column is inconsistent with the row's detail columns.
    - `missed_change`: the incoming row has a null where the merged row has a value, or vice versa.
    - `superseded`: the match appears in `incoming` only with a different outcome.
    - `withdrawn`: the match is absent from `incoming`.
    - `repeated_key`: another row has the same key.

    After `incoming` is merged, non-null values cannot differ. Comparing null bitmasks is therefore
    sufficient, and avoids shuffling the detail strings.
    """
    result = F.col("match_result")
    null_mask = sum(
        F.isnull(name).cast("int") * 2**bit for bit, name in enumerate(DETAIL_COLUMNS)
    )
    # A match has at most three outcomes, so each aggregation yields one small row per match.
    latest_masks = (
        F.max_by("nulls", F.when(result == code, F.col("row_id"))) for code in OUTCOMES
    )
    incoming_masks = incoming.withColumn("nulls", null_mask).groupBy(*MATCH_KEY)
    incoming_masks = incoming_masks.agg(F.array(*latest_masks).alias("reported"))
    outcome_counts = F.array(*(F.count_if(result == code) for code in OUTCOMES))
    key_counts = merged.groupBy(*MATCH_KEY).agg(outcome_counts.alias("copies"))
    duplicate_keys = key_counts.filter(F.array_max("copies") > 1)

    stale_checks = [
        F.col("total_goals") != F.col("home_score") + F.col("away_score"),
        F.col("is_neutral") != neutral_flag(),
        F.col("stored_importance") != F.col("match_importance"),
    ]
    audit_df = merged.withColumnRenamed("match_importance", "stored_importance")
    audit_df = with_importance(audit_df, weights).select(
        "action",
        "row_id",
        *OUTCOME_KEY,
        null_mask.alias("nulls"),
        any_of(stale_checks).alias("stale"),
    )
    join = plan_salted_join(audit_df, MATCH_KEY, spread_by=["row_id"])
    audit_df = join(join(audit_df, duplicate_keys), incoming_masks)

    new_null_mask = F.col("reported")[result]
    checks = {
        "stale_derived": F.col("stale"),
        "missed_change": new_null_mask != F.col("nulls"),
        "superseded": new_null_mask.isNull() & F.isnotnull("reported"),
        "withdrawn": F.isnull("reported"),
        "repeated_key": F.col("copies")[result] > 1,
    }
    finding = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    findings = audit_df.select("action", "row_id", finding.alias("finding"), *MATCH_KEY)
    return findings.dropna(subset="finding")


def _get_latest_per_key(
    matches: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Keep the row with the highest `row_id` per key, packing non-key columns into a struct."""
    payload = F.struct(*(column for column in matches.columns if column not in keys))
    return latest_per_key(matches, keys, ["row_id"]).select(*keys, payload.alias(name))


def _join_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join the latest old and new rows of each match.

    Both inputs are deduplicated on the join key, so the join adds no shuffle and has no hot key.
    """
    old = _get_latest_per_key(old, MATCH_KEY, "old")
    new = _get_latest_per_key(new, MATCH_KEY, "new")
    return old.join(new, list(MATCH_KEY), "full")


def _changed(name: str) -> Column:
    return ~F.col("old")[name].eqNullSafe(F.col("new")[name])
