"""Tests on empty tables: fixed-size results keep their row counts, and only training raises."""

from concurrent.futures import ThreadPoolExecutor

from gatewatch.plans import named_queries
from gatewatch.schemas import TABLE_TYPES
from tests.tables import make_fold_parameters, append_table_file

EXPECTED_ROW_COUNTS = {
    "approx_feature_quantiles": 16,
    "band_quantile_sweep": 9,
    "calibration_table": 10,
    "check_latest_export": 1,
    "class_shares": 3,
    "column_coverage": 45,
    "delay_summary": 1,
    "eda_report": 1,
    "feature_signal_audit": 9,
    "feature_variant_diff": 21,
    "fit_logistic": 10,
    "history_column_roles": 15,
    "join_coverage": 3,
    "load_factor_summary": 1,
    "model_quality": 1,
    "recalibrate_saved_model": 1,
    "request_effect_test": 1,
    "watch_list_capture": 10,
}
TRAINING_QUERIES = (
    "cross_validated_quality",
    "feature_importance",
    "model_roundtrip",
    "score_incomplete_flights",
    "train_calibrated_model",
    "train_score_export_run",
)


def test_all_queries_handle_empty_tables(spark, tmp_path):
    for name in TABLE_TYPES:
        append_table_file(
            tmp_path,
            name,
            [{"fold_id": 0, **make_fold_parameters()}] if name == "saved_model" else [],
        )

    def get_row_count_or_error(query) -> int | str:
        try:
            return len(query(spark, tmp_path).collect())
        except ValueError as error:
            return str(error).partition(";")[0]

    queries = named_queries()
    with ThreadPoolExecutor(4) as pool:
        actual = dict(zip(queries, pool.map(get_row_count_or_error, queries.values())))
    expected_errors = dict.fromkeys(
        TRAINING_QUERIES, "Training needs 5 late and 5 other flights"
    )
    assert actual == dict.fromkeys(queries, 0) | EXPECTED_ROW_COUNTS | expected_errors
