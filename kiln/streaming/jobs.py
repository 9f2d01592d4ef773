"""Streaming jobs over the scoring-request, event and conversation tables.

Every job reads its table as a file stream, writes append-only file sinks
under the shared work folder with checkpoints, and returns the batch view of
its sink (for keyed updates: the last version of each row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.streaming.runner import file_stream, run_to_files
from kiln.streaming.state import NO_TIME, chat_updates, final_versions, means_in_ranges, rolling_mean_updates, settled_means

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, endpoint string, content_type string, body string"
EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BODY_KEYS = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]
FEATURE_NAMES = ["time_s"] + [f"v{i}" for i in range(1, 29)] + ["amount"]


def parse_requests(requests: DataFrame) -> DataFrame:
    """Typed features and a `reason` (NULL for valid deliveries) of each scoring request.

    Valid: content type application/json and a JSON object whose keys Time,
    V1..V28 and Amount (exact case) each hold a finite number or numeric text.
    """
    schema = "struct<" + ", ".join(f"`{k}`: string" for k in BODY_KEYS) + ">"
    # a generator of one row: a filter on its values can't be moved before it, where it would parse the body once for each of them
    parsed = requests.select("*", F.explode(F.array(F.from_json(F.col("body"), schema))).alias("_b"))
    is_object = F.json_object_keys(F.col("body")).isNotNull()
    values = {f: F.col(f"_b.{k}").try_cast("double") for k, f in zip(BODY_KEYS, FEATURE_NAMES)}
    out = parsed.withColumns(values)
    finite = [F.col(f).isNotNull() & ~F.isnan(F.col(f)) & (F.abs(F.col(f)) != float("inf")) for f in FEATURE_NAMES]
    all_ok = finite[0]
    for c in finite[1:]:
        all_ok = all_ok & c
    reason = (
        F.when(F.col("content_type") != "application/json", F.lit("content type is not application/json"))
        .when(F.col("body").isNull() | (F.trim(F.col("body")) == ""), F.lit("empty body"))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit("body is not a JSON object"))
        .when(~all_ok, F.lit("missing or non-numeric field"))
    )
    return out.withColumn("reason", reason).drop("_b")


def score_requests(requests: DataFrame, model) -> DataFrame:
    """(request_id, received_at, endpoint, fraud) for valid deliveries, with the given pipeline model."""
    from pyspark.ml.functions import vector_to_array

    valid = parse_requests(requests).where(F.col("reason").isNull())
    scored = model.transform(valid)
    return scored.select("request_id", "received_at", "endpoint", vector_to_array("probability").getItem(1).alias("fraud"))


def hourly_requests(spark: SparkSession, folder: str, glob: str, out: str) -> DataFrame:
    """(hour, endpoint, deliveries, requests, rejected): deliveries in each UTC hour, those that were a request's first, and the malformed ones.

    The stream keeps no state: it stores what the counts need of each delivery once,
    restarts included. The counts are taken from the stored rows, so they are exact
    however late or in whatever order deliveries come.
    """
    received = parse_requests(file_stream(spark, folder, glob, REQUEST_SCHEMA))
    run_to_files(received.select("request_id", "received_at", "endpoint", F.col("reason").isNotNull().alias("rejected")), f"{out}/deliveries", f"{out}/checkpoints/deliveries")
    stored = spark.read.parquet(f"{out}/deliveries")
    hour = F.timestamp_seconds(F.floor(F.unix_micros("received_at") / 3_600_000_000) * 3600).alias("hour")
    deliveries = stored.groupBy(hour, "endpoint").agg(F.count("*").alias("deliveries"), F.lit(0).cast("long").alias("requests"), F.count_if("rejected").alias("rejected"))
    first = stored.groupBy("request_id").agg(F.min(F.struct("received_at", "endpoint")).alias("first")).select("first.*")
    requests = first.groupBy(hour, "endpoint").agg(F.lit(0).cast("long").alias("deliveries"), F.count("*").alias("requests"), F.lit(0).cast("long").alias("rejected"))
    counts = ["deliveries", "requests", "rejected"]
    return deliveries.unionByName(requests).groupBy("hour", "endpoint").agg(*(F.sum(c).alias(c) for c in counts))


def score_stream(spark: SparkSession, folder: str, glob: str, out: str, model) -> tuple[DataFrame, DataFrame]:
    """Run the scoring stream into `out` (scores and quarantine); returns both sinks as tables."""
    stream = file_stream(spark, folder, glob, REQUEST_SCHEMA)
    run_to_files(score_requests(stream, model), f"{out}/scores", f"{out}/checkpoints/scores")
    bad = parse_requests(stream).where(F.col("reason").isNotNull()).select("request_id", "reason")
    run_to_files(bad, f"{out}/quarantine", f"{out}/checkpoints/quarantine")
    return spark.read.parquet(f"{out}/scores"), spark.read.parquet(f"{out}/quarantine")


def alert_stream(spark: SparkSession, folder: str, glob: str, out: str, model, cities: DataFrame, seed: int) -> DataFrame:
    """Map alerts: every '/predict_map' delivery with fraud >= 0.5 gets one uniformly drawn city."""
    from kiln.plans.fraud import draw_city

    stream = file_stream(spark, folder, glob, REQUEST_SCHEMA)
    scored = score_requests(stream, model)
    hits = scored.where((F.col("endpoint") == "/predict_map") & (F.col("fraud") >= 0.5))
    alerts = draw_city(hits, cities, seed, "alert", F.col("request_id"), F.unix_micros("received_at"))
    alerts = alerts.select("request_id", "received_at", "fraud", "location_id", F.col("city").alias("title"), "latitude", "longitude")
    run_to_files(alerts, f"{out}/alerts", f"{out}/checkpoints/alerts")
    return spark.read.parquet(f"{out}/alerts")


def rolling_fraud_stream(spark: SparkSession, folder: str, glob: str, out: str, model, n: int = 30) -> DataFrame:
    """Per endpoint, the mean of the last n fraud probabilities in (received_at, request_id) order, to one decimal."""
    stream = file_stream(spark, folder, glob, REQUEST_SCHEMA)
    time = F.coalesce(F.unix_micros("received_at"), F.lit(NO_TIME)).alias("t")
    scored = score_requests(stream, model).select("endpoint", time, F.col("request_id").alias("id"), F.col("fraud").alias("v"))
    run_to_files(scored, f"{out}/scored", f"{out}/checkpoints/scored")
    final = means_in_ranges(spark.read.parquet(f"{out}/scored"), "endpoint", ["t", "id", "v"], n)
    return final.select(
        F.col("id").alias("request_id"), F.timestamp_micros("t").alias("received_at"), "endpoint", F.round("mean", 1).alias("rolling_fraud")
    )


def rolling_event_stream(spark: SparkSession, folder: str, glob: str, out: str, n: int = 30, lateness_hours: float = 24.0) -> DataFrame:
    """Per user, the mean of the last n event values (missing ones skipped) in (ts, event_id) order, to one decimal."""
    stream = file_stream(spark, folder, glob, EVENT_SCHEMA)
    keyed = stream.withColumn("_t", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)"))
    updates = rolling_mean_updates(keyed, "user_id", "bigint", "_t", "event_id", "value", n, int(lateness_hours * 3600e6))
    run_to_files(updates, f"{out}/updates", f"{out}/checkpoints/updates")
    final = settled_means(spark.read.parquet(f"{out}/updates"), "user_id", n)
    ts = F.expr("timestampadd(MICROSECOND, t, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    return final.select(F.col("id").alias("event_id"), "user_id", ts.alias("ts"), F.round("mean", 1).alias("rolling"))


def chat_state_stream(spark: SparkSession, folder: str, glob: str, out: str, exit_pattern: str) -> DataFrame:
    """Per conversation, kept turns as state until the first goodbye; the final state of each conversation."""
    stream = file_stream(spark, folder, glob, CONVERSATION_SCHEMA)
    run_to_files(chat_updates(stream, exit_pattern), f"{out}/updates", f"{out}/checkpoints/updates")
    final = final_versions(spark.read.parquet(f"{out}/updates"), ["conv_id"])
    return final.select("conv_id", "n_turns", "closed", "history")
