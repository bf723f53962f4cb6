"""Declared schemas of the warehouse tables and of the landed responses.

Timestamps carry no zone: they are UTC wall-clock values, so they are
``TimestampNTZType`` and the session time zone is pinned to UTC.
"""

from pyspark.sql import types as T

API_RESPONSES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("observation_start", T.DateType()),
    T.StructField("body", T.StringType()),
])

RAW_OBSERVATIONS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("observation_date", T.DateType()),
    T.StructField("value", T.StringType()),
    T.StructField("vintage_date", T.TimestampNTZType()),
    T.StructField("run_id", T.StringType()),
])

FACT_OBSERVATIONS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("observation_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("is_revised", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

DIM_SERIES = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("seasonal_adjustment", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])

SERIES_CATALOG = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("frequency", T.StringType()),
])

PIPELINE_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("series_count", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_msg", T.StringType()),
    T.StructField("macro_regime", T.StringType()),
])

TABLES = {
    "api_responses": API_RESPONSES,
    "raw_observations": RAW_OBSERVATIONS,
    "fact_observations": FACT_OBSERVATIONS,
    "dim_series": DIM_SERIES,
    "series_catalog": SERIES_CATALOG,
    "pipeline_runs": PIPELINE_RUNS,
}

# Columns that identify a row of a table, where the table has such a key.
KEYS = {
    "fact_observations": ("series_id", "observation_date"),
    "dim_series": ("series_id",),
    "pipeline_runs": ("run_id",),
}

# Columns a table declares NOT NULL.
REQUIRED = {
    "fact_observations": ("series_id", "observation_date", "loaded_at"),
    "dim_series": ("series_id", "title"),
    "pipeline_runs": ("run_id", "started_at"),
    "raw_observations": ("series_id", "observation_date", "vintage_date", "run_id"),
}

# The decoded (not yet cleaned) observations of one run.
PARSED_OBSERVATIONS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("observation_date", T.DateType()),
    T.StructField("value", T.StringType()),
])

CLEAN_OBSERVATIONS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("observation_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
])

SERIES_METADATA = T.StructType([T.StructField("run_id", T.StringType())] + list(DIM_SERIES.fields))

# Declared column defaults: a value filled where a row leaves the column NULL.
# "now" stands for the load time the caller passes.
DEFAULTS = {
    "raw_observations": {"vintage_date": "now"},
    "fact_observations": {"is_revised": False, "loaded_at": "now"},
    "pipeline_runs": {"started_at": "now", "status": "running"},
}
