"""Scoring requests as they arrive on a stream.

The model is resolved once, when the stream starts: the newest approved
version of the registry group. Each micro-batch keeps only request ids not
already answered (retries repeat a request exactly), scores them, and adds
them to a table keyed by request id; malformed requests also go to a
quarantine table with their status. Both merges keep the first answer, so
a replayed batch or a restart gives the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.plans.evaluation import FRAUD_GROUP
from cardwatch.plans.scoring import STATUS_OK, load_approved, parse_requests, score_requests
from cardwatch.sources.schemas import SCORE_REQUEST
from cardwatch.streaming.keyed import KeyedTable
from cardwatch.streaming.payments import DEFAULT_BUCKETS, run_available

SCORED = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("endpoint_name", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("model_name", T.StringType()),
    T.StructField("score", T.DoubleType()), T.StructField("class", T.IntegerType()),
])

QUARANTINE = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("endpoint_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("body", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def request_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Scoring requests as a stream over the Parquet files of ``source_dir``."""
    reader = spark.readStream.schema(SCORE_REQUEST).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def stream_score(spark: SparkSession, stream: DataFrame, versions: DataFrame, root: str,
                 group: str = FRAUD_GROUP, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Score the request stream with the model approved at start; returns the scored table."""
    model = load_approved(spark, versions, group)
    stage = os.path.join(root, "stage")
    scored = KeyedTable(spark, os.path.join(root, "scored"), SCORED, ["request_id"], buckets, stage)
    quarantine = KeyedTable(spark, os.path.join(root, "quarantine"), QUARANTINE, ["request_id"], buckets, stage)

    def process(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select("request_id").distinct()
        touched = scored.touched(ids)
        answered = scored.read_buckets(touched).select("request_id")
        fresh = batch.join(answered, "request_id", "left_anti")
        out = score_requests(spark, fresh, versions, None, group, model=model)
        scored.rewrite(touched, lambda cur: cur.unionByName(out.join(cur.select("request_id"), "request_id",
                                                                       "left_anti")), f"scored-{batch_id}")
        bad = (parse_requests(fresh.dropDuplicates(["request_id"])).where(F.col("status") != STATUS_OK)
               .select("request_id", "endpoint_name", "received_at", "body", F.col("status").alias("reason")))
        q_touched = quarantine.touched(bad)
        quarantine.rewrite(q_touched, lambda cur: cur.unionByName(bad.join(cur.select("request_id"), "request_id",
                                                                             "left_anti")), f"quarantine-{batch_id}")

    run_available(stream, process, os.path.join(root, "checkpoint"))
    return scored.read()
