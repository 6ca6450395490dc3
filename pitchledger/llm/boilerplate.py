"""Remove boilerplate lines that appear on many sites, using only DataFrame operations.

Boilerplate is defined by distinct site count, not frequency: a line repeated a million times on one
site is kept. Distinct sites per line are estimated with a HyperLogLog sketch, which has a fixed
size and is merged before the shuffle, so the most common line costs no more than any other. Exact
counts are computed only for lines whose estimate is too close to the threshold to be reliable.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.rows import (
    doc_id,
    join_with_auto_broadcast,
    join_skewed,
    unpack_rows,
    pack_row,
)
from pitchledger.scaling.scratch import materialize

_WHITESPACE = " \t\r\v\f"


@dataclass(frozen=True)
class BoilerplateConfig:
    """Detection settings. A line is boilerplate if it appears on at least `min_sites` sites.

    Sketches have 2 ** `sketch_bits` registers. An estimate within `doubt` standard errors of the
    threshold, or within one site of it, is replaced by an exact count.
    """

    min_sites: int = 5
    sketch_bits: int = 12
    doubt: float = 6.0

    @property
    def margin(self) -> int:
        """The distance from the threshold within which an estimate needs an exact count."""
        standard_error = 1.04 / math.sqrt(2**self.sketch_bits)
        return max(1, math.ceil(self.doubt * standard_error * self.min_sites))


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    spread: BoilerplateConfig = BoilerplateConfig(),
) -> DataFrame:
    """Remove boilerplate lines from each row's `text` and add `n_lines` and `n_removed`.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines are always
    kept, as are documents that lose all their lines. Null text stays null and has zero lines.
    Null sites are excluded from site counts, but their documents are still cleaned.
    Duplicate rows are cleaned identically. A text duplicated across enough sites is treated
    entirely as boilerplate, so deduplicate first if one copy should be preserved.
    """
    lines = materialize(explode_lines(docs, site))
    boilerplate = materialize(find_boilerplate_lines(lines, spread))
    removals = materialize(
        join_skewed(lines, boilerplate, "line_hash", "doc_id", "left_semi")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.array_join(F.collect_set("line_no").cast("array<string>"), ",").alias(
                "removed"
            )
        )
    )

    rows = docs.select(doc_id(), F.xxhash64("text").alias("text_hash"), pack_row())
    rows = join_with_auto_broadcast(
        rows, removals, ["doc_id", "text_hash"], "left"
    ).select(
        "row",
        F.split("row.text", "\n").alias("lines"),
        F.split("removed", ",").cast("array<int>").alias("removed"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return unpack_rows(
        rows,
        text=F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
            cleaned_text
        ),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)),
        n_removed=F.coalesce(F.array_size("removed"), F.lit(0)),
    )


def explode_lines(docs: DataFrame, site: str) -> DataFrame:
    """Return one narrow row per non-blank line, with its position, `site` and `line_hash`.

    Uses a 128-bit hash because a 64-bit hash would have collisions on a large crawl.
    """
    keyed_docs = docs.select(
        doc_id(),
        F.xxhash64("text").alias("text_hash"),
        F.col(site).cast("string").alias("site"),
        "text",
    )
    lines = keyed_docs.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed_line = F.btrim("line", F.lit(_WHITESPACE))
    return lines.filter(trimmed_line != "").select(
        "doc_id",
        "text_hash",
        "line_no",
        "site",
        F.unhex(F.md5(trimmed_line)).alias("line_hash"),
    )


def build_site_sketches(
    lines: DataFrame, spread: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Build a HyperLogLog `sketch` of the distinct sites for each `line_hash`."""
    sketch = F.hll_sketch_agg(F.xxhash64("site"), spread.sketch_bits).alias("sketch")
    return lines.filter(F.col("site").isNotNull()).groupBy("line_hash").agg(sketch)


def merge_sketches(*tables: DataFrame) -> DataFrame:
    """Merge the sketches of several crawls by `line_hash`, without rescanning any text."""
    sketches = reduce(DataFrame.unionByName, tables)
    return sketches.groupBy("line_hash").agg(F.hll_union_agg("sketch").alias("sketch"))


def find_boilerplate_lines(
    lines: DataFrame, spread: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return the `line_hash` of each boilerplate line in materialized `explode_lines` output."""
    excess_sites = F.col("estimate") - spread.min_sites
    candidates = materialize(
        build_site_sketches(lines, spread)
        .select("line_hash", F.hll_sketch_estimate("sketch").alias("estimate"))
        .filter(excess_sites >= -spread.margin)
    )
    above_margin = candidates.filter(excess_sites > spread.margin).select("line_hash")
    within_margin = candidates.filter(excess_sites <= spread.margin).select("line_hash")
    confirmed = (
        join_skewed(lines, within_margin, "line_hash", "doc_id", "left_semi")
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= spread.min_sites)
    )
    return above_margin.unionByName(confirmed.select("line_hash"))
