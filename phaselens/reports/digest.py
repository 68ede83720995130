"""Single-pass scans of trace text: one aggregates for any number of reports, the other exports matching lines."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from phaselens.functions.checksum import build_checksum_term_sql
from phaselens.functions.phase import has_all_patterns
from phaselens.functions.trace_line import MALFORMED, format_export_line
from phaselens.operators.staging import staged_table
from phaselens.reports.catalog import EXPORT, REPORTS, Report
from phaselens.reports.tallies import Tally, compute_tallies
from phaselens.schema import PHASE_SCHEMA, REJECTED_LINE_SCHEMA, TRACE_LINE_SCHEMA
from phaselens.sources import folders, trace_text

MISCOUNTED_REASON = "miscounted_patterns"

# Rejected lines, per-report phase counts and the checksum are computed as extra tallies in the same scan.
_SET_ASIDE = "set_aside"
_USES = "uses"
_CHECKSUM = "checksum"


class TraceDigest:
    """Trace line aggregates required by the given reports, staged in the shared folder.

    `counts` contains `n_lines`, the `checksum` of those lines, `n_malformed`, `n_miscounted`, and the
    number of phases each report covers, keyed by report id.
    """

    def __init__(self, lines: DataFrame, report_ids: Sequence[str]):
        reports = {report_id: REPORTS[report_id] for report_id in report_ids}
        columns = {
            "reason": _rejection_reason(reports.values()),
            "source_partition": spark_partition_id(),
        }
        usage_mask_terms = [
            f"if({report.draws_on}, {1 << bit}, 0)"
            for bit, report in enumerate(reports.values())
        ]
        tallies = [
            *dict.fromkeys(report.tally for report in reports.values()),
            # Duplicate lines without line numbers are aggregated, but only within their source partition.
            Tally(
                _SET_ASIDE,
                "reason IS NOT NULL",
                value="source_partition",
                details=tuple(REJECTED_LINE_SCHEMA.names),
            ),
            Tally(_USES, "true", value=" + ".join(["0", *usage_mask_terms])),
            Tally(_CHECKSUM, "true", amount=build_checksum_term_sql("line")),
        ]

        # Spark casts only the fields that these tallies read. The other fields are only validated.
        parsed_df = trace_text.with_fields(
            trace_text.classify_lines(lines), PHASE_SCHEMA.names
        ).withColumns(columns)
        observation = Observation()
        aggregated_df = compute_tallies(
            parsed_df, tallies, trace_text.is_well_formed()
        ).observe(observation, *_counters(report_ids))
        self._sums = staged_table(aggregated_df, partition_by=["tally"])
        self.counts = {name: count or 0 for name, count in observation.get.items()}

    def tally(self, tally: Tally) -> DataFrame:
        """Return the aggregated rows for the given tally."""
        return self._sums.filter(f"tally = '{tally.name}'").select(
            "key", "value", "amount"
        )

    def malformed(self) -> DataFrame:
        """Return the malformed lines with their origin and rejection `reason`."""
        return self._set_aside(*MALFORMED)

    def miscounted(self) -> DataFrame:
        """Return the phases rejected by a report, with their origin and rejection `reason`."""
        return self._set_aside(MISCOUNTED_REASON)

    def _set_aside(self, *reasons: str) -> DataFrame:
        rejected_df = self._sums.filter(
            (col("tally") == _SET_ASIDE) & col("reason").isin(*reasons)
        )
        return rejected_df.selectExpr("*", "explode(sequence(1, amount))").select(
            REJECTED_LINE_SCHEMA.names
        )


class TraceExport:
    """Export of the lines containing all given patterns, formatted and written to `folder` without a shuffle.

    Malformed lines are written to a sibling partition in the same pass. See `TraceDigest` for `counts`.
    """

    def __init__(self, lines: DataFrame, patterns: Sequence[int], staging_folder: str):
        parsed_df = trace_text.with_fields(
            trace_text.classify_lines(lines), ["patterns"]
        )
        observation = Observation()
        flagged_df = parsed_df.withColumn(
            "is_match", has_all_patterns(patterns)
        ).observe(
            observation,
            F.count("*").alias("n_lines"),
            expr(f"coalesce(sum({build_checksum_term_sql('line')}), 0) AS checksum"),
            count_if(trace_text.is_malformed()).alias("n_malformed"),
            count_if("is_match").alias(EXPORT),
        )
        rejected_json = to_json(
            struct(*TRACE_LINE_SCHEMA.names, col("kind").alias("reason"))
        )
        filtered_df = flagged_df.filter(col("is_match") | trace_text.is_malformed())
        output_df = filtered_df.select(
            "is_match",
            when(col("is_match"), format_export_line()).otherwise(rejected_json),
        )
        output_df.write.partitionBy("is_match").text(staging_folder)
        self.counts = observation.get
        self.folder = f"{staging_folder}/is_match=true"
        self._spark = lines.sparkSession
        self._rejected = f"{staging_folder}/is_match=false"
        folders.ensure_folder(self._spark, self.folder)

    def malformed(self) -> DataFrame:
        """Return the malformed lines with their origin and rejection `reason`. Requires at least one such line."""
        return self._spark.read.schema(REJECTED_LINE_SCHEMA).json(
            folders.escaped(self._rejected)
        )


def _rejection_reason(reports: Iterable[Report]) -> Column:
    reason = when(trace_text.is_malformed(), col("kind"))
    for report in reports:
        if report.sets_aside:
            reason = reason.when(report.sets_aside(), MISCOUNTED_REASON)
    return reason


def _counters(report_ids: Iterable[str]) -> list[Column]:
    predicates = {
        report_id: f"tally = '{_USES}' AND getbit(value, {bit}) = 1"
        for bit, report_id in enumerate(report_ids)
    }
    predicates |= {
        "n_lines": f"tally = '{_USES}'",
        "checksum": f"tally = '{_CHECKSUM}'",
    }
    predicates |= {
        "n_malformed": f"reason IN {MALFORMED}",
        "n_miscounted": f"reason = '{MISCOUNTED_REASON}'",
    }
    return [
        expr(f"sum(if({predicate}, amount, 0))").alias(name)
        for name, predicate in predicates.items()
    ]
