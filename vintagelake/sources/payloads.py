"""Decode landed HTTP responses of the time-series service.

A landed response is a row ``(run_id, series_id, kind, http_status,
fetched_at, observation_start, body)``.  Bodies are parsed once into a
VARIANT, which keeps JSON types: a value sent as the number ``1`` instead of
the string ``"1"`` is told apart, which ``from_json`` cannot do.

Observations bodies look like ``{"observations": [{"date": "YYYY-MM-DD",
"value": "..."}], ...}`` and metadata bodies like ``{"seriess": [{"id",
"title", "units", "frequency", "seasonal_adjustment", "notes"}]}``.  A
response is valid only as a whole: one bad element rejects the series'
response, and the other series of the run still load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OBSERVATIONS = "observations"
SERIES = "series"

# Rejection reasons, in the order they are tested.
HTTP_ERROR = "http_error"
NO_BODY = "no_body"
BAD_JSON = "bad_json"
EMPTY_SERIESS = "empty_seriess"
BAD_SHAPE = "bad_shape"
BAD_DATE = "bad_date"

ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
METADATA_TEXT_FIELDS = ("id", "title", "units", "frequency", "seasonal_adjustment")


def _json_type(v: Column, path: str) -> Column:
    """The JSON type name of the field at ``path`` ('STRING', 'BIGINT',
    'OBJECT<...>', 'VOID' for null), or NULL when it is absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_string(v: Column, path: str) -> Column:
    return F.coalesce(_json_type(v, path) == F.lit("STRING"), F.lit(False))


def _is_calendar_date(text: Column) -> Column:
    return F.coalesce(text.rlike(ISO_DATE_TEXT) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(),
                      F.lit(False))


def _with_payload(responses: DataFrame) -> DataFrame:
    """Add ``payload``, the parsed body, NULL unless the whole body is one JSON
    value.

    The parser stops at the end of the first value and ignores what follows.
    So the body is parsed as a member of an object that ends in a member the
    body cannot contain, a hash of itself, and no third member may appear.
    Generating the column keeps Spark from repeating the parser in each
    expression and filter that reads it.
    """
    mark = F.xxhash64("body").cast("string")
    framed = F.try_parse_json(F.concat(F.lit('{"body":'), F.col("body"), F.lit(',"mark":"'), mark, F.lit('"}')))
    members = F.try_variant_get("_framed", "$", "map<string,variant>")
    whole = (F.try_variant_get("_framed", "$.mark", "string") == mark) & (F.size(members) == 2)
    return (responses.select("*", F.explode(F.array(framed)).alias("_framed"))
            .withColumn("payload", F.when(whole, F.try_variant_get("_framed", "$.body", "variant"))).drop("_framed"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``payload`` (the parsed body) and ``reason`` (NULL for a valid
    response, else why it is rejected) to landed responses."""
    parsed = _with_payload(responses)
    top_type = F.schema_of_variant(F.col("payload"))
    is_object = F.coalesce(top_type.startswith("OBJECT"), F.lit(False))

    obs = F.try_variant_get(F.col("payload"), "$.observations", "array<variant>")
    obs_shape_ok = F.coalesce(
        F.forall(obs, lambda e: _is_string(e, "$.date") & _is_string(e, "$.value")), F.lit(False))
    obs_dates_ok = F.coalesce(
        F.forall(obs, lambda e: _is_calendar_date(F.try_variant_get(e, "$.date", "string"))),
        F.lit(False))

    seriess = F.try_variant_get(F.col("payload"), "$.seriess", "array<variant>")
    first = F.get(seriess, 0)
    notes_type = F.schema_of_variant(F.try_variant_get(first, "$.notes", "variant"))
    meta_shape_ok = F.coalesce(
        F.size(seriess) > 0, F.lit(False))
    for name in METADATA_TEXT_FIELDS:
        meta_shape_ok = meta_shape_ok & _is_string(first, f"$.{name}")
    meta_shape_ok = meta_shape_ok & (notes_type.isNull() | notes_type.isin("STRING", "VOID"))

    is_obs = F.col("kind") == F.lit(OBSERVATIONS)
    reason = (F.when(F.col("http_status") != F.lit(200), F.lit(HTTP_ERROR))
              .when(F.col("body").isNull(), F.lit(NO_BODY))
              .when(~is_object, F.lit(BAD_JSON))
              .when(~is_obs & F.coalesce(F.size(seriess) == 0, F.lit(False)), F.lit(EMPTY_SERIESS))
              .when(is_obs & ~obs_shape_ok, F.lit(BAD_SHAPE))
              .when(~is_obs & ~meta_shape_ok, F.lit(BAD_SHAPE))
              .when(is_obs & ~obs_dates_ok, F.lit(BAD_DATE)))
    return parsed.withColumn("reason", reason)


def choose_responses(responses: DataFrame) -> DataFrame:
    """One row per ``(run_id, series_id, kind)``: the response a load uses.

    That is the valid response landed last (ties: smallest body in code-point
    order); when none is valid, the latest row, whose ``reason`` says why the
    series is rejected.  Retries and responses landed twice thus count once.
    The window groups hold the few retries of one request, never a whole
    series history.
    """
    # Decoding is the expensive step, so the landed text is first spread over
    # all shuffle partitions by request; the window below reuses that
    # partitioning, so this is the only exchange.  An explicit partition count
    # is kept as is by adaptive execution.
    partitions = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = responses.repartition(partitions, "run_id", "series_id", "kind")
    classified = classify_responses(spread)
    w = Window.partitionBy("run_id", "series_id", "kind").orderBy(
        F.col("reason").isNull().desc(), F.col("fetched_at").desc(), F.col("body").asc_nulls_last())
    return (classified.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def payload_rejects(responses: DataFrame) -> DataFrame:
    """Requests of a run with no valid response, with the reason taken from
    their latest response.  Observations and metadata fail independently; no
    body or request detail beyond the status is kept."""
    return (choose_responses(responses).filter(F.col("reason").isNotNull())
            .select("run_id", "series_id", "kind", "http_status", "reason"))


def observation_dates(payload: Column) -> Column:
    """The dates of a valid observations payload, as an array."""
    elements = F.try_variant_get(payload, "$.observations", "array<variant>")
    return F.transform(elements, lambda e: F.to_date(F.try_variant_get(e, "$.date", "string"), "yyyy-MM-dd"))


def _observation_rows(valid: DataFrame) -> DataFrame:
    elements = F.try_variant_get(F.col("payload"), "$.observations", "array<variant>")
    pairs = F.transform(elements, lambda e: F.struct(
        F.try_variant_get(e, "$.date", "string").alias("date"),
        F.try_variant_get(e, "$.value", "string").alias("value")))
    return (valid.select("run_id", "series_id", F.explode(pairs).alias("_obs"))
            .select("run_id", "series_id",
                    F.to_date(F.col("_obs.date"), "yyyy-MM-dd").alias("observation_date"),
                    F.col("_obs.value").alias("value")))


def parse_observations(responses: DataFrame) -> DataFrame:
    """Every observation of every valid observations response, one row each.

    The series id is the one requested, never the body's; the value text is
    kept exactly as sent, the missing-value marker ``"."`` included.  A
    response landed twice gives its rows twice.
    """
    obs = classify_responses(responses.filter(F.col("kind") == F.lit(OBSERVATIONS)))
    return _observation_rows(obs.filter(F.col("reason").isNull()))


def chosen_observations(chosen: DataFrame) -> DataFrame:
    """The observations of the chosen valid observations responses (see
    :func:`choose_responses`)."""
    valid = chosen.filter((F.col("kind") == F.lit(OBSERVATIONS)) & F.col("reason").isNull())
    return _observation_rows(valid)


def _metadata_rows(valid: DataFrame) -> DataFrame:
    first = F.get(F.try_variant_get(F.col("payload"), "$.seriess", "array<variant>"), 0)

    def text(name: str) -> Column:
        return F.try_variant_get(first, f"$.{name}", "string")

    return valid.select(
        "run_id",
        text("id").alias("series_id"),
        text("title").alias("title"),
        text("units").alias("units"),
        text("frequency").alias("frequency"),
        text("seasonal_adjustment").alias("seasonal_adjustment"),
        F.lit(None).cast("string").alias("category"),
        text("notes").alias("notes"),
        F.col("fetched_at").alias("last_updated"))


def parse_series_metadata(responses: DataFrame) -> DataFrame:
    """Dimension rows from every valid metadata response: the first element
    of its ``seriess`` array, id taken from the body, texts exactly as sent,
    category left empty and ``last_updated`` the landing time."""
    meta = classify_responses(responses.filter(F.col("kind") == F.lit(SERIES)))
    return _metadata_rows(meta.filter(F.col("reason").isNull()))


def chosen_metadata(chosen: DataFrame) -> DataFrame:
    """Dimension rows of the chosen valid metadata responses."""
    valid = chosen.filter((F.col("kind") == F.lit(SERIES)) & F.col("reason").isNull())
    return _metadata_rows(valid)
