"""Parse CSV files into typed records, matching columns by header and supporting multiline fields.

Spark's multiline reader uses one task per file, and one unclosed quote consumes the rest of the
file. This module reads files line by line, so they remain splittable. A multiline record can only
run from a line with an odd number of quotes to the next such line, and that span can be validated
on its own. If it is invalid, its first line is malformed and parsing resumes on the next line.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchledger.scaling.joins import lookup_join
from pitchledger.scaling.parallel import run_in_parallel
from pitchledger.scaling.scratch import materialize
from pitchledger.scaling.windows import with_row_number, with_lookback_columns
from pitchledger.schema import RECORD_SCHEMA
from pitchledger.sources.csv_text import (
    field_text,
    fields_of,
    has_unreadable_value,
    is_well_quoted,
    typed_values,
)
from pitchledger.sources.reports import create_report_df

ACCEPTED = "accepted"
BAD_VALUE = "bad_value"
MALFORMED = "malformed"
BAD_HEADER = "bad_header"
REJECTED_TEXT_SCHEMA = {
    "file_name": "string",
    "line_no": "bigint",
    "status": "string",
    "text": "string",
}

_FILE_SCHEMA = {"file_id": "bigint", "file_name": "string"}
_LINE = ["file_id", "line_no"]
_SPAN = ["file_id", "first", "last"]
_LINES_PER_FILE, _LINES_PER_BLOCK = 2**38, 1024


@dataclass(frozen=True)
class CsvFiles:
    """CSV `files` (`file_id`, `file_name`) and materialized `lines` (`line_no`, `line`, `ending`)."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, *paths: str) -> Self:
        """Read the given files or directories, assigning file IDs in name order."""
        text_df = spark.read.text(list(paths), lineSep="\n")
        # The file listing includes empty files, which produce no rows in the scan.
        file_names = sorted(
            name.replace(":///", ":/", 1) for name in text_df.inputFiles()
        )
        if len(set(file_names)) < len(file_names):
            raise ValueError("the paths name a file more than once")
        files_df = create_report_df(spark, [*enumerate(file_names)], _FILE_SCHEMA)

        split_keys = ["file_name", "split_start"]
        lines_df = materialize(
            text_df.select(
                F.regexp_replace("_metadata.file_path", r"^(\w+):///", "$1:/").alias(
                    "file_name"
                ),
                F.col("_metadata.file_block_start").alias("split_start"),
                F.monotonically_increasing_id().alias("place"),
                *_split_line_ending(F.col("value"), is_last=F.lit(False)),
            )
        )
        splits_df = lines_df.groupBy(*split_keys).agg(
            F.count("*").alias("n"), F.max("place").alias("last")
        )
        running_count = F.sum("n").over(
            Window.partitionBy("file_name").orderBy("split_start")
        )
        offsets_df = splits_df.select(
            *split_keys, (running_count - F.col("last")).alias("shift")
        )
        joined_df = lookup_join(
            lines_df, materialize(offsets_df.join(files_df, "file_name")), split_keys
        )
        line_no = (F.col("place") + F.col("shift")).alias("line_no")
        return cls(files_df, joined_df.select("file_id", line_no, "line", "ending"))

    @classmethod
    def of_contents(cls, contents_df: DataFrame) -> Self:
        """Create an instance from a DataFrame of `file_id`, `file_name` and `content`."""
        split_df = contents_df.select(
            "file_id", F.split("content", "\n").alias("pieces")
        )
        counted_df = split_df.withColumn("count", F.size("pieces"))
        lines_df = counted_df.select(
            "file_id", "count", F.posexplode("pieces").alias("place", "piece")
        )
        line_no = (F.col("place").cast("bigint") + 1).alias("line_no")
        line_cols = _split_line_ending(
            F.col("piece"), is_last=line_no == F.col("count")
        )
        files_df = contents_df.select("file_id", "file_name")
        return cls(
            files_df, materialize(lines_df.select("file_id", line_no, *line_cols))
        )

    def parse(self) -> DataFrame:
        """Parse and materialize one row per record, or per line for files with an invalid header.

        Each row has `file_id`, `file_name`, its starting `line_no`, a `row_id` that increases in
        file and line order, and a `status`. Accepted rows hold the nine typed values; other rows
        hold the raw `text`. A header must contain each of the nine columns exactly once, in any
        order. Extra columns are allowed.
        """
        headers_df, span_lines_df = run_in_parallel(
            self.files.sparkSession, self._headers, self._possible_spans
        )
        span_lines_df = materialize(
            lookup_join(
                span_lines_df,
                _filter_record_spans(span_lines_df, headers_df),
                _SPAN,
                "left_semi",
            )
        )
        is_last = F.col("line_no") == F.col("last")
        fragment = F.when(is_last, F.col("line")).otherwise(F.concat("line", "ending"))
        fragments = F.sort_array(
            F.collect_list(F.struct("line_no", fragment.alias("piece")))
        )["piece"]
        multiline_df = span_lines_df.groupBy("file_id", "first").agg(
            F.array_join(fragments, "").alias("line")
        )

        single_line_df = lookup_join(
            self.lines, span_lines_df.select(*_LINE), _LINE, "left_anti"
        )
        # Add a placeholder row so that empty files are still reported.
        empty_files_df = headers_df.filter("is_empty").select(
            "file_id", F.lit(1).alias("line_no")
        )
        records_df = single_line_df.unionByName(
            multiline_df.toDF(*_LINE, "line"), allowMissingColumns=True
        )
        records_df = records_df.unionByName(empty_files_df, allowMissingColumns=True)
        return materialize(
            _validate_records(lookup_join(records_df, headers_df, ["file_id"]))
        )

    def _headers(self) -> DataFrame:
        """Return each file's column indexes and field count (`width`, null for an invalid header)."""
        first_lines_df = self.lines.filter("line_no = 1").select(
            "file_id",
            F.regexp_replace("line", "^\N{BYTE ORDER MARK}", "").alias("line"),
        )
        line = F.col("line")
        fields = F.col("fields")
        names = F.col("names")
        parsed_df = self.files.join(first_lines_df, "file_id", "left")
        parsed_df = parsed_df.withColumn("fields", fields_of(line))
        parsed_df = parsed_df.withColumn("names", F.transform(fields, field_text))
        matched_names = F.sort_array(
            F.filter(names, lambda name: name.isin(*RECORD_SCHEMA))
        )
        is_valid = is_well_quoted(line, fields) & (
            matched_names == F.lit(sorted(RECORD_SCHEMA))
        )
        headers_df = parsed_df.select(
            F.lit(0).alias("download"),
            "file_id",
            "file_name",
            line.isNull().alias("is_empty"),
            F.when(is_valid, F.size(fields)).alias("width"),
            *(
                (F.array_position(names, n) - 1).cast("int").alias(f"{n}_place")
                for n in RECORD_SCHEMA
            ),
        )
        numbered_df = with_row_number(
            materialize(headers_df), ["download"], ["file_id"], "file_no"
        )
        return materialize(numbered_df.drop("download"))

    def _possible_spans(self) -> DataFrame:
        """Return the lines of each candidate multiline record, from opening to closing quote."""
        line, quote = F.col("line"), F.lit('"')
        quote_count = F.octet_length(line) - F.octet_length(F.replace(line, quote))
        unbalanced_df = self.lines.filter(
            (quote_count % 2 == 1) & (F.col("line_no") > 1)
        ).select(
            *_LINE,
            _count_fields(F.concat(line, quote)).isNotNull().alias("opens"),
            _count_fields(F.concat(quote, line)).isNotNull().alias("closes"),
        )
        start_line_no = F.lag(F.when(F.col("opens"), F.col("line_no")))
        spans_df = with_lookback_columns(
            materialize(unbalanced_df),
            ["file_id"],
            ["line_no"],
            1,
            lambda w: {"first": start_line_no.over(w)},
        )
        spans_df = spans_df.filter("first IS NOT NULL AND closes").withColumnRenamed(
            "line_no", "last"
        )
        # Explode in two steps to limit array size, since stray quotes can be arbitrarily far apart.
        blocks = F.explode(F.sequence("first", "last", F.lit(_LINES_PER_BLOCK))).alias(
            "block"
        )
        line_numbers = F.sequence(
            "block", F.least(F.col("block") + _LINES_PER_BLOCK - 1, "last")
        )
        line_keys_df = spans_df.select(*_SPAN, blocks).select(
            *_SPAN, F.explode(line_numbers).alias("line_no")
        )
        return materialize(
            lookup_join(self.lines, materialize(line_keys_df), _LINE, "inner")
        )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted records in the download schema."""
    return parsed_df.filter(F.col("status") == ACCEPTED).select(
        "row_id", *RECORD_SCHEMA
    )


def get_rejected_text(parsed_df: DataFrame) -> DataFrame:
    """Return rejected records, plus the lines of rejected files with their line endings."""
    return parsed_df.filter(F.col("status") != ACCEPTED).select(*REJECTED_TEXT_SCHEMA)


def get_parse_statuses(parsed_df: DataFrame) -> DataFrame:
    """Return one status row per record and one per rejected file."""
    statuses_df = parsed_df.filter(
        (F.col("status") != BAD_HEADER) | (F.col("line_no") == 1)
    )
    return statuses_df.select(*_LINE, "status", *RECORD_SCHEMA)


def _split_line_ending(raw_line: Column, is_last: Column) -> tuple[Column, Column]:
    """Return the content and line ending of an LF-delimited segment. The last has no ending."""
    is_crlf = raw_line.endswith("\r") & ~is_last
    line = F.when(is_crlf, F.left(raw_line, F.length(raw_line) - 1)).otherwise(raw_line)
    ending = F.when(is_last, "").when(is_crlf, "\r\n").otherwise("\n")
    return line.alias("line"), ending.alias("ending")


def _count_fields(text: Column) -> Column:
    """Return the field count, or null if a quote is misplaced or unclosed."""
    return F.when(is_well_quoted(text, fields_of(text)), F.size(fields_of(text)))


def _filter_record_spans(span_lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Keep spans that are correctly quoted, match the header's field count and start a record."""

    def quote_unless_at(boundary_col: str) -> Column:
        return F.when(F.col("line_no") == F.col(boundary_col), "").otherwise('"')

    field_count = _count_fields(
        F.concat(quote_unless_at("first"), "line", quote_unless_at("last"))
    )
    field_counts_df = (
        span_lines_df.select(*_SPAN, (field_count - 1).alias("commas"))
        .groupBy(*_SPAN)
        .agg(
            F.when(F.count("commas") == F.count("*"), F.sum("commas") + 1).alias(
                "fields"
            )
        )
    )
    joined_df = lookup_join(
        field_counts_df, headers_df.select("file_id", "width"), ["file_id"]
    )
    valid_df = materialize(joined_df.filter("fields = width").select(*_SPAN))

    # In rare cases a line both ends one span and starts another. In a chain of such spans, every
    # second one overlaps the preceding record and must be dropped.
    span_ends_df = valid_df.select("file_id", F.col("last").alias("first"))
    chained_df = valid_df.join(span_ends_df, ["file_id", "first"], "left_semi")
    file_window = Window.partitionBy("file_id").orderBy("first")
    is_chain_start = ~F.lag("last").over(file_window).eqNullSafe(F.col("first"))
    chained_df = chained_df.withColumns(
        {"place": F.row_number().over(file_window), "begins": is_chain_start}
    )
    chain_index = F.col("place") - F.max(F.when(F.col("begins"), F.col("place"))).over(
        file_window
    )
    overlapping_df = chained_df.withColumn("in_run", chain_index).filter(
        "in_run % 2 = 0"
    )
    return materialize(valid_df.join(overlapping_df.select(*_SPAN), _SPAN, "left_anti"))


def _validate_records(records_df: DataFrame) -> DataFrame:
    """Add a parse status and typed values to records already joined to their header metadata."""
    line = F.col("line")
    fields = F.col("fields")
    status = F.col("status")
    has_bad_header = F.col("width").isNull()
    filtered_df = records_df.filter(
        has_bad_header | (F.col("line_no") > 1) & (line != "")
    )
    fields_df = filtered_df.withColumn("fields", fields_of(line)).withColumns(
        {name: field_text(F.get(fields, f"{name}_place")) for name in RECORD_SCHEMA}
    )
    validated_df = fields_df.withColumn(
        "status",
        F.when(has_bad_header, BAD_HEADER)
        .when(
            ~is_well_quoted(line, fields) | (F.size(fields) != F.col("width")),
            MALFORMED,
        )
        .when(has_unreadable_value(), BAD_VALUE)
        .otherwise(ACCEPTED),
    )
    rejected_text = F.when(has_bad_header, F.concat_ws("", line, "ending")).when(
        status != ACCEPTED, line
    )
    return validated_df.select(
        *_LINE,
        "file_name",
        (F.col("file_no") * _LINES_PER_FILE + F.col("line_no")).alias("row_id"),
        status,
        *typed_values(status == ACCEPTED),
        rejected_text.alias("text"),
    )
