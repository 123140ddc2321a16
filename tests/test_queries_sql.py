"""Every query with reference SQL returns exactly the SQL's rows, on clean and odd tables."""

from __future__ import annotations

import pytest

from ordersight.plans import operations_queries as operations
from ordersight.plans import pipeline_queries as pipeline
from ordersight.plans import raw_queries as raw
from ordersight.plans import staged_queries as staged
from ordersight.streaming import deliveries as streams
from tests.conftest import assert_matches_sql, tables_dir

CASES = {
    "strip_text": (raw.strip_text, raw.STRIP_TEXT_SQL),
    "remove_literals": (raw.remove_literals, raw.REMOVE_LITERALS_SQL),
    "nullify_tokens": (raw.nullify_tokens, raw.NULLIFY_TOKENS_SQL),
    "rename_columns": (raw.rename_columns, raw.RENAME_COLUMNS_SQL),
    "recode_values": (raw.recode_values, raw.RECODE_VALUES_SQL),
    "drop_missing": (raw.drop_missing, raw.DROP_MISSING_SQL),
    "filter_coordinates": (raw.filter_coordinates, raw.FILTER_COORDINATES_SQL),
    "coerce_numeric": (raw.coerce_numeric, raw.COERCE_NUMERIC_SQL),
    "impute_median": (raw.impute_median, raw.IMPUTE_MEDIAN_SQL),
    "impute_constant": (raw.impute_constant, raw.IMPUTE_CONSTANT_SQL),
    "impute_mode": (raw.impute_mode, raw.IMPUTE_MODE_SQL),
    "cast_integer": (raw.cast_integer, raw.CAST_INTEGER_SQL),
    "parse_dates": (raw.parse_dates, raw.PARSE_DATES_SQL),
    "cap_quantile": (raw.cap_quantile, raw.CAP_QUANTILE_SQL),
    "order_distance": (raw.order_distance, raw.ORDER_DISTANCE_SQL),
    "order_hour": (raw.order_hour, raw.ORDER_HOUR_SQL),
    "calendar_features": (raw.calendar_features, raw.CALENDAR_FEATURES_SQL),
    "peak_flag": (raw.peak_flag_query, raw.PEAK_FLAG_SQL),
    "on_time_flag": (raw.on_time_flag_query, raw.ON_TIME_FLAG_SQL),
    "geo_key": (raw.geo_key_query, raw.GEO_KEY_SQL),
    "drop_funnel": (raw.drop_funnel, raw.DROP_FUNNEL_SQL),
    "cleaning_statistics": (raw.cleaning_statistics, raw.CLEANING_STATISTICS_SQL),
    "profile_outliers": (raw.profile_outliers, raw.PROFILE_OUTLIERS_SQL),
    "dedupe_first": (raw.dedupe_first, raw.DEDUPE_FIRST_SQL),
    "profile_nulls": (raw.profile_nulls, raw.PROFILE_NULLS_SQL),
    "profile_hidden_nulls": (raw.profile_hidden_nulls, raw.PROFILE_HIDDEN_NULLS_SQL),
    "profile_value_counts": (raw.profile_value_counts, raw.PROFILE_VALUE_COUNTS_SQL),
    "profile_coordinates": (raw.profile_coordinates, raw.PROFILE_COORDINATES_SQL),
    "profile_ranges": (raw.profile_ranges, raw.PROFILE_RANGES_SQL),
    "profile_preview": (raw.profile_preview, raw.PROFILE_PREVIEW_SQL),
    "profile_shape": (raw.profile_shape, raw.PROFILE_SHAPE_SQL),
    "courier_attribute_drift": (raw.courier_attribute_drift_query, raw.COURIER_ATTRIBUTE_DRIFT_SQL),
    "check_primary_keys": (staged.check_primary_keys, staged.CHECK_PRIMARY_KEYS_SQL),
    "check_foreign_keys": (staged.check_foreign_keys, staged.CHECK_FOREIGN_KEYS_SQL),
    "check_null_keys": (staged.check_null_keys, staged.CHECK_NULL_KEYS_SQL),
    "table_row_counts": (staged.table_row_counts, staged.TABLE_ROW_COUNTS_SQL),
    "validate_times": (staged.validate_times_query, staged.VALIDATE_TIMES_SQL),
    "elapsed_seconds": (staged.elapsed_seconds_query, staged.ELAPSED_SECONDS_SQL),
    "week_start": (staged.week_start_query, staged.WEEK_START_SQL),
    "distance_bucket": (staged.distance_bucket_query, staged.DISTANCE_BUCKET_SQL),
    "clean_deliveries": (pipeline.clean_deliveries, pipeline.CLEAN_DELIVERIES_SQL),
    "dim_courier": (pipeline.dim_courier, pipeline.DIM_COURIER_SQL),
    "dim_restaurant": (pipeline.dim_restaurant, pipeline.DIM_RESTAURANT_SQL),
    "dim_date": (pipeline.dim_date, pipeline.DIM_DATE_SQL),
    "dim_location": (pipeline.dim_location, pipeline.DIM_LOCATION_SQL),
    "dim_conditions": (pipeline.dim_conditions, pipeline.DIM_CONDITIONS_SQL),
    "build_star_schema": (pipeline.build_star_schema, pipeline.FACT_ORDERS_SQL),
    "weekly_sla_from_raw": (pipeline.weekly_sla_from_raw, pipeline.WEEKLY_SLA_FROM_RAW_SQL),
    "courier_history": (operations.courier_history, operations.COURIER_HISTORY_SQL),
    "courier_open_deliveries": (operations.courier_open_deliveries, operations.COURIER_OPEN_DELIVERIES_SQL),
    "publish_warehouse": (operations.publish_warehouse, operations.PUBLISH_WAREHOUSE_SQL),
    "kpi_difference_intervals": (operations.kpi_difference_intervals, operations.KPI_DIFFERENCE_INTERVALS_SQL),
    "monthly_courier_scorecard": (operations.monthly_courier_scorecard, operations.MONTHLY_COURIER_SCORECARD_SQL),
    "delivery_map_tiles": (operations.delivery_map_tiles, operations.DELIVERY_MAP_TILES_SQL),
    "stream_drop_funnel": (streams.stream_drop_funnel, raw.DROP_FUNNEL_SQL),
    "stream_dedupe_orders": (streams.stream_dedupe_orders, raw.DEDUPE_FIRST_SQL),
    "stream_standardize_deliveries": (streams.stream_standardize_deliveries, streams.STANDARDIZED_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    query, sql = CASES[name]
    path = tables_dir(folder)
    assert_matches_sql(query(spark, path), path, sql)
