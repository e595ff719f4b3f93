"""Departure-delay risk scoring for airline operations, built on Apache Spark.

Typical usage::

    features = build_feature_table(**load_inputs(spark, data_dir))
    model = train_model(features)
    ranked = rank_and_band(model.score(features))

:func:`train_and_score` runs these steps end to end, along with reporting, validation and export.
"""

from gatewatch.exploration.summary import eda_statistics
from gatewatch.features.history import FeatureBundle, build_feature_bundle
from gatewatch.features.table import build_feature_table
from gatewatch.features.warehouse import build_warehouse_table
from gatewatch.jobs.checking import check_latest_in_folder
from gatewatch.jobs.csv_loading import load_csv_folder
from gatewatch.jobs.reports import write_eda_report
from gatewatch.jobs.scoring import RunResult, score_with_saved_model, train_and_score
from gatewatch.model.risk_model import RiskModel
from gatewatch.model.training import train_model
from gatewatch.session import build_session
from gatewatch.sources.exports import read_export, write_export
from gatewatch.sources.inputs import load_inputs
from gatewatch.triage.bands import EXPORT_RULE, TRIAGE_RULE, BandRule
from gatewatch.triage.checks import InvalidExport, validate_export
from gatewatch.triage.ranking import rank_and_band

__all__ = [
    "EXPORT_RULE",
    "TRIAGE_RULE",
    "BandRule",
    "FeatureBundle",
    "InvalidExport",
    "RiskModel",
    "RunResult",
    "build_feature_bundle",
    "build_feature_table",
    "build_session",
    "build_warehouse_table",
    "check_latest_in_folder",
    "eda_statistics",
    "load_csv_folder",
    "load_inputs",
    "rank_and_band",
    "read_export",
    "score_with_saved_model",
    "train_and_score",
    "train_model",
    "validate_export",
    "write_eda_report",
    "write_export",
]
