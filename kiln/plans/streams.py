"""Streaming jobs bound to the input tables: each table is read as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.plans import documents, fraud
from kiln.sources.workspace import run_dir
from kiln.streaming import jobs


def fraud_stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests as a stream, scored with the latest published fraud model; bad ones quarantined."""
    _, model = fraud.latest_or_trained_model(spark, data_dir)
    scores, _ = jobs.score_stream(spark, data_dir, "fraud_requests.parquet", run_dir(spark, "fraud_stream_score"), model)
    return scores.select("request_id", "received_at", "endpoint", "fraud")


def fraud_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = fraud.latest_or_trained_model(spark, data_dir)
    cities = fraud.load_cities(spark, data_dir)
    out = jobs.alert_stream(spark, data_dir, "fraud_requests.parquet", run_dir(spark, "fraud_stream_alerts"), model, cities, fraud.SEED)
    return out


def fraud_stream_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = fraud.latest_or_trained_model(spark, data_dir)
    return jobs.rolling_fraud_stream(spark, data_dir, "fraud_requests.parquet", run_dir(spark, "fraud_stream_rolling"), model)


def fraud_requests_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, new requests and rejected deliveries per hour and endpoint of the scoring service."""
    return jobs.hourly_requests(spark, data_dir, "fraud_requests.parquet", run_dir(spark, "fraud_requests_hourly"))


def event_value_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.rolling_event_stream(spark, data_dir, "events.parquet", run_dir(spark, "event_rolling"))


def chat_stream_state(spark: SparkSession, data_dir: str) -> DataFrame:
    pattern = "(" + "|".join(documents.EXIT_WORDS) + ")"
    return jobs.chat_state_stream(spark, data_dir, "conversations.parquet", run_dir(spark, "chat_state"), pattern)
