"""Load the feed into a versioned match table, with one queryable snapshot per month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.records import to_utc_date
from pitchledger.scaling.scratch import materialize, scratch_scope
from pitchledger.scaling.windows import latest_per_key
from pitchledger.schema import HOME_WIN, MATCH_KEY, MESSAGE_ORDER
from pitchledger.sources.reports import create_report_df
from pitchledger.sources.versioned import VersionedTable

_START_LABEL = "start"


def load_by_month(
    table: VersionedTable, matches: DataFrame, results: DataFrame
) -> None:
    """Store the matches as version 0, then one version per UTC month in which results were sent.

    Each version is labelled with its month's first day, and a month is loaded only once.
    """
    table.add(latest_per_key(matches, MATCH_KEY, ["row_id"]), _START_LABEL)
    with_month = results.withColumn("month", F.trunc(to_utc_date("sent_at"), "month"))
    with scratch_scope(table.spark):
        # Sort by month to enable data skipping when reading a single month.
        latest = latest_per_key(with_month, ["month", *MATCH_KEY], MESSAGE_ORDER)
        latest = materialize(latest.sortWithinPartitions("month"))
        months = latest.agg(
            F.sort_array(F.collect_set("month")).cast("array<string>")
        ).first()[0]
        for month in months:
            table.add(latest.filter(F.col("month") == month), month)


def summarize_versions(table: VersionedTable) -> DataFrame:
    """Return each version's month, row count, home wins and total goals in a single pass."""
    aggs = {
        "row_count": F.count("*"),
        "home_wins": F.count_if(F.col("match_result") == HOME_WIN),
        "goal_sum": F.sum("total_goals"),
    }
    subtotals = (
        table.read_all_versions()
        .groupBy("first_version", "last_version")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .select(
            F.explode(F.sequence("first_version", "last_version")).alias("version_no"),
            *aggs,
        )
    )
    # Union with the version list so that empty versions still appear in the output.
    labels = [(version.number, version.label) for version in table.versions()]
    versions_df = create_report_df(
        table.spark, labels, {"version_no": "int", "label": "string"}
    )
    return (
        subtotals.unionByName(versions_df, allowMissingColumns=True)
        .groupBy("version_no")
        .agg(
            F.max(F.col("label").try_cast("date")).alias("batch_month"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in aggs),
        )
    )
