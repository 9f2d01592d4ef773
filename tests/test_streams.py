import glob
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from kiln.plans import fraud, streams
from kiln.streaming import jobs, state


def _split_table(spark, data_dir, name, parts, key):
    """Write the table as several files (one per micro-batch), ordered by `key`."""
    folder = tempfile.mkdtemp(prefix="kiln-stream-src-")
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    bucket = F.ntile(parts).over(Window.orderBy(*key)) - 1
    tagged = df.withColumn("_part", bucket)
    for p in range(parts):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/p{p}")
    return folder


def _move_parts(spark, src, dst, parts):
    for p in parts:
        spark.read.parquet(f"{src}/p{p}").coalesce(1).write.parquet(f"{dst}/p{p}.parquet")


def test_event_rolling_stream_equals_batch(spark, sf001):
    src = _split_table(spark, sf001, "events", 4, ["ts", "event_id"])
    live = tempfile.mkdtemp(prefix="kiln-stream-live-")
    out = tempfile.mkdtemp(prefix="kiln-stream-out-")
    _move_parts(spark, src, live, [0, 1])
    jobs.rolling_event_stream(spark, live, "*.parquet", out).count()
    _move_parts(spark, src, live, [2, 3])
    got = jobs.rolling_event_stream(spark, live, "*.parquet", out)
    ev = spark.read.parquet(f"{sf001}/events.parquet")
    w = Window.partitionBy("user_id").orderBy("ts", "event_id").rowsBetween(-29, 0)
    want = ev.select("event_id", "user_id", "ts", F.round(F.avg("value").over(w), 1).alias("rolling"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_rolling_means_are_exact_however_late_rows_come(spark, sf001):
    """Every file spans the whole period, the query stops and restarts in between, and rows without a time take part."""
    ev = spark.read.parquet(f"{sf001}/events.parquet")
    untimed = ev.limit(3).withColumn("ts", F.lit(None).cast(ev.schema["ts"].dataType)).withColumn("event_id", -F.col("event_id") - 1)
    ev = ev.unionByName(untimed).withColumn("_part", F.pmod(F.xxhash64("event_id"), F.lit(4))).cache()
    live = tempfile.mkdtemp(prefix="kiln-stream-live-")
    out = tempfile.mkdtemp(prefix="kiln-stream-out-")
    for p in range(4):
        ev.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{live}/p{p}.parquet")
        got = jobs.rolling_event_stream(spark, live, "*.parquet", out)
    w = Window.partitionBy("user_id").orderBy("ts", "event_id").rowsBetween(-29, 0)
    want = ev.select("event_id", "user_id", "ts", F.round(F.avg("value").over(w), 1).alias("rolling"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_many_tasks_share_the_means_of_a_key(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 3 > 0, F.lit("a")).alias("k"), (F.col("id") % 90).alias("t"), "id", F.when(F.col("id") % 7 > 0, F.rand(1)).alias("v")).cache()
    want = rows.select("k", "t", "id", F.avg("v").over(Window.partitionBy("k").orderBy("t", "id").rowsBetween(-29, 0)).alias("mean"))
    for size in (30, 64, 100_000):
        assert sorted(state.means_in_ranges(rows, "k", ["t", "id"], 30, size).collect(), key=lambda r: r.id) == want.orderBy("id").collect()


def test_fraud_means_need_no_state(spark, sf001):
    _, model = fraud.latest_or_trained_model(spark, sf001)
    out = tempfile.mkdtemp(prefix="kiln-stream-out-")
    got = jobs.rolling_fraud_stream(spark, sf001, "fraud_requests.parquet", out, model)
    scored = jobs.score_requests(spark.read.parquet(f"{sf001}/fraud_requests.parquet"), model)
    last = Window.partitionBy("endpoint").orderBy("received_at", "request_id", "fraud").rowsBetween(-29, 0)
    want = scored.select("request_id", "received_at", "endpoint", F.round(F.avg("fraud").over(last), 1).alias("rolling_fraud"))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    assert not glob.glob(f"{out}/checkpoints/*/state/*")


def test_tables_stored_as_folders_are_read(spark, sf001):
    folder = tempfile.mkdtemp(prefix="kiln-stream-table-")
    spark.read.parquet(f"{sf001}/conversations.parquet").repartition(3, "conv_id").write.parquet(f"{folder}/conversations.parquet")
    ends = lambda d: sorted((r.conv_id, r.n_turns, r.closed) for r in streams.chat_stream_state(spark, d).collect())
    assert ends(folder) == ends(sf001) != []


def test_score_stream_restart_loses_and_repeats_nothing(spark, sf001):
    _, model = fraud.latest_or_trained_model(spark, sf001)
    src = _split_table(spark, sf001, "fraud_requests", 3, ["received_at", "request_id"])
    live = tempfile.mkdtemp(prefix="kiln-stream-live-")
    out = tempfile.mkdtemp(prefix="kiln-stream-out-")
    _move_parts(spark, src, live, [0])
    jobs.score_stream(spark, live, "*.parquet", out, model)
    _move_parts(spark, src, live, [1, 2])
    scores, bad = jobs.score_stream(spark, live, "*.parquet", out, model)
    total = spark.read.parquet(f"{sf001}/fraud_requests.parquet").count()
    assert scores.count() + bad.count() == total
    batch = jobs.score_requests(spark.read.parquet(f"{sf001}/fraud_requests.parquet"), model)
    assert sorted(scores.collect()) == sorted(batch.collect())
    assert scores.where((F.col("fraud") < 0) | (F.col("fraud") > 1)).count() == 0


def test_alerts_only_for_map_requests(spark, sf001):
    alerts = streams.fraud_stream_alerts(spark, sf001)
    scored = streams.fraud_stream_score(spark, sf001)
    qualifying = scored.where((F.col("endpoint") == "/predict_map") & (F.col("fraud") >= 0.5)).count()
    assert alerts.count() == qualifying


def test_request_validation(spark):
    # made-up request bodies for the test: valid, numeric text, missing key, wrong type, NaN, wrong case
    full = {k: 1.0 for k in jobs.BODY_KEYS}
    import json

    rows = [
        (1, "application/json", json.dumps(full)),
        (2, "application/json", json.dumps({**full, "V3": "2.5"})),
        (3, "application/json", json.dumps({k: v for k, v in full.items() if k != "Amount"})),
        (4, "text/plain", json.dumps(full)),
        (5, "application/json", json.dumps(full)[:-5]),
        (6, "application/json", json.dumps({**full, "V1": "abc"})),
        (7, "application/json", json.dumps({**full, "V2": float("nan")})),
        (8, "application/json", json.dumps({**{k.lower(): v for k, v in full.items()}})),
        (9, "application/json", "null"),
    ]
    df = spark.createDataFrame(rows, "request_id long, content_type string, body string")
    got = {r.request_id: r.reason is None for r in jobs.parse_requests(df).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False, 7: False, 8: False, 9: False}


def test_hourly_counts_are_exact_in_any_order_and_after_a_restart(spark, sf001):
    src = _split_table(spark, sf001, "fraud_requests", 4, ["received_at", "request_id"])
    live, out = tempfile.mkdtemp(prefix="kiln-stream-live-"), tempfile.mkdtemp(prefix="kiln-stream-out-")
    for parts in ([3, 1], [2, 0]):  # later deliveries arrive first
        _move_parts(spark, src, live, parts)
        got = jobs.hourly_requests(spark, live, "*.parquet", out).collect()
    rows = jobs.parse_requests(spark.read.parquet(f"{sf001}/fraud_requests.parquet")).select("request_id", "received_at", "endpoint", "reason").toPandas()
    hour = rows.received_at.dt.floor("h")
    first = rows.sort_values(["received_at", "endpoint"]).drop_duplicates("request_id").index
    want = rows.assign(hour=hour, new=rows.index.isin(first), bad=rows.reason.notna()).groupby(["hour", "endpoint"])
    want = {(h, e): (len(g), g.new.sum(), g.bad.sum()) for (h, e), g in want}
    assert {(r.hour, r.endpoint): (r.deliveries, r.requests, r.rejected) for r in got} == want
