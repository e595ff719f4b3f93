"""Jobs for raw deliveries: report missing inputs, build features and score flights."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from gatewatch.extracts.features import SCOPE_COLUMNS, delivered_features
from gatewatch.extracts.scan import Extracts
from gatewatch.folders import FolderPath
from gatewatch.jobs.scoring import score_for_export
from gatewatch.model.risk_model import RiskModel
from gatewatch.operators.joins import join_group_summary
from gatewatch.operators.scratch import checkpoint
from gatewatch.sources.exports import write_export
from gatewatch.sources.notes import find_missing_inputs, write_notes
from gatewatch.sources.tables import write_table
from gatewatch.triage.bands import EXPORT_RULE, BandRule
from gatewatch.triage.checks import run_all_checks
from gatewatch.triage.ranking import DAY_KEY, has_flight_identity, rank_and_band


def write_data_quality_notes(extracts: Extracts, out_dir: FolderPath) -> DataFrame:
    """Overwrite ``notes``, and return the findings with their affected row counts."""
    findings_df = checkpoint(find_missing_inputs(extracts.catalog()))
    write_notes(findings_df, out_dir, SCOPE_COLUMNS)
    lines_df = extracts.narrowed_to(
        extracts.files.join(findings_df, "file_id", "left_semi")
    ).split()
    row_counts_df = lines_df.groupBy("file_id").agg(
        count_if("accepted").alias("row_count")
    )
    return findings_df.join(row_counts_df, "file_id", "left").selectExpr(
        *SCOPE_COLUMNS,
        "dataset",
        "finding",
        "missing_columns",
        "nvl(row_count, 0) AS row_count"
    )


def write_delivery_features(extracts: Extracts, out_dir: FolderPath) -> DataFrame:
    """Overwrite ``notes`` and ``features``, partitioned by delivery, and read the features back."""
    write_notes(find_missing_inputs(extracts.catalog()), out_dir, SCOPE_COLUMNS)
    with delivered_features(extracts) as features_df:
        stored_df = write_table(features_df, out_dir, "features", *SCOPE_COLUMNS)
    # Spark reads an empty-string partition value back as null.
    return stored_df.fillna("", SCOPE_COLUMNS)


def score_deliveries(
    extracts: Extracts,
    model: RiskModel,
    out_dir: FolderPath,
    rule: BandRule = EXPORT_RULE,
) -> DataFrame:
    """Score, rank and validate each delivery independently, in a single set of Spark jobs.

    Overwrites ``set_aside``, ``validation`` and ``exports``, which has a CSV directory for each
    delivery that passed validation. Returns the ranked flights with an ``exported`` flag.
    """
    with delivered_features(extracts) as built_features_df:
        features_df = checkpoint(built_features_df)
    write_table(features_df.filter(~has_flight_identity()), out_dir, "set_aside")
    scored_df = score_for_export(features_df, model, "line_id", *SCOPE_COLUMNS)
    ranked_df = rank_and_band(
        scored_df,
        rule,
        rank_by=(*SCOPE_COLUMNS, *DAY_KEY),
        band_by=SCOPE_COLUMNS,
        row_id="line_id",
    )
    validation_df = write_table(
        run_all_checks(ranked_df, SCOPE_COLUMNS, rule), out_dir, "validation"
    )
    flights_df = join_group_summary(
        ranked_df,
        validation_df.selectExpr(*SCOPE_COLUMNS, "verdict = 'PASS' AS exported"),
        SCOPE_COLUMNS,
    )
    write_export(flights_df.filter("exported"), out_dir, "exports", by=SCOPE_COLUMNS)
    return flights_df
