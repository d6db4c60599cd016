"""Threshold routing of raw readings and reports over the raw topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.json_codec import decode_readings
from smogwatch.functions.timeparse import seconds_between, utc_date
from smogwatch.operators.series import running_max_before
from smogwatch.schemas import MEASURES, ROUTING_LIMITS
from smogwatch.session import checkpointed

ROUTES = ("processed", "anomalies", "incomplete")


def breach_flag(limits: dict[str, float] = ROUTING_LIMITS) -> Column:
    """OR of ``measure >= limit``: true, false, or NULL when undecided."""
    flag = None
    for m, limit in limits.items():
        term = F.col(m) >= F.lit(float(limit))
        flag = term if flag is None else (flag | term)
    return flag


def route_column(limits: dict[str, float] = ROUTING_LIMITS) -> Column:
    """'anomalies' on any breach, else 'processed' when all measures are
    present, else 'incomplete' (a NULL measure leaves the flag undecided)."""
    all_present = None
    for m in limits:
        term = F.col(m).isNotNull()
        all_present = term if all_present is None else (all_present & term)
    return (F.when(F.coalesce(breach_flag(limits), F.lit(False)), F.lit("anomalies"))
            .when(all_present, F.lit("processed"))
            .otherwise(F.lit("incomplete")))


def raw_messages(topic_messages: DataFrame, topic: str = "raw_data") -> DataFrame:
    """Messages of one topic (raw readings by default)."""
    return topic_messages.filter(F.col("topic") == topic)


def route_readings(decoded: DataFrame, limits: dict[str, float] = ROUTING_LIMITS) -> DataFrame:
    """Add the ``route`` column to decoded readings."""
    return decoded.withColumn("route", route_column(limits))


def route_raw_messages(topic_messages: DataFrame,
                       limits: dict[str, float] = ROUTING_LIMITS) -> DataFrame:
    """Decode every raw message and give it a route; one row per message."""
    decoded = decode_readings(raw_messages(topic_messages))
    return route_readings(decoded, limits).select(
        "message_id", "station_id", "measured_at", *MEASURES, "route")


def route_latest_message(topic_messages: DataFrame,
                         limits: dict[str, float] = ROUTING_LIMITS) -> DataFrame:
    """Per station, the routed message with the greatest (measured_at, message_id).

    ``max_by`` is a plain aggregate, so map tasks pre-aggregate and a hot
    station costs one row per map task in the shuffle.
    """
    routed = route_raw_messages(topic_messages, limits).filter(
        F.col("station_id").isNotNull() & F.col("measured_at").isNotNull())
    payload = F.struct("message_id", "measured_at", *MEASURES, "route")
    best = routed.groupBy("station_id").agg(
        F.max_by(payload, F.struct("measured_at", "message_id")).alias("m"))
    return best.select("station_id", "m.message_id", "m.measured_at",
                       *[f"m.{c}" for c in MEASURES], "m.route")


def malformed_messages(topic_messages: DataFrame) -> DataFrame:
    """Raw messages that cannot be fully decoded, with the first reason."""
    decoded = decode_readings(raw_messages(topic_messages), with_reason=True)
    return decoded.filter(F.col("reason").isNotNull()).select("message_id", "reason")


def flow_counts(topic_messages: DataFrame, limits: dict[str, float] = ROUTING_LIMITS) -> DataFrame:
    """Messages read, undecodable, and sent to each route, in one aggregate pass."""
    decoded = decode_readings(raw_messages(topic_messages), with_reason=True)
    routed = route_readings(decoded, limits)
    aggs = [F.count(F.lit(1)).alias("input"),
            F.count_if(F.col("reason") == "not_json").alias("undecodable")]
    aggs += [F.count_if(F.col("route") == r).alias(r) for r in ROUTES]
    totals = routed.agg(*aggs)
    names = ["input", *ROUTES, "undecodable"]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("route"),
                                           F.col(n).cast("long").alias("n_messages"))
                                  for n in names]))
    return totals.select(stacked.alias("r")).select("r.route", "r.n_messages")


def daily_route_counts(topic_messages: DataFrame,
                       limits: dict[str, float] = ROUTING_LIMITS) -> DataFrame:
    """Per station and UTC day, messages per route."""
    routed = route_raw_messages(topic_messages, limits).filter(
        F.col("station_id").isNotNull() & F.col("measured_at").isNotNull())
    return (routed.groupBy("station_id", utc_date(F.col("measured_at")).alias("day"))
            .agg(F.count_if(F.col("route") == "processed").alias("n_processed"),
                 F.count_if(F.col("route") == "anomalies").alias("n_anomalies"),
                 F.count_if(F.col("route") == "incomplete").alias("n_incomplete")))


def late_messages(topic_messages: DataFrame) -> DataFrame:
    """Messages that arrived after a newer reading of the same station.

    Arrival order is (msg_timestamp, message_id). The running maximum of
    measured_at over earlier arrivals is computed per arrival-time bucket.
    Needs ``spark.checkpoint.dir``.
    """
    decoded = decode_readings(raw_messages(topic_messages),
                              keep=("message_id", "msg_timestamp"))
    # Decoded once and checkpointed: sizing the buckets, the per-bucket
    # maxima and the in-bucket running maxima all read these four columns.
    valid = decoded.filter(F.col("station_id").isNotNull() & F.col("measured_at").isNotNull()) \
        .select("message_id", "msg_timestamp", "station_id", "measured_at")
    valid = checkpointed(valid)
    with_max = running_max_before(valid, ["station_id"], ["msg_timestamp", "message_id"],
                                  time_col="msg_timestamp", value_col="measured_at",
                                  out_col="newest_before")
    late = with_max.filter(F.col("newest_before") > F.col("measured_at"))
    return late.select("message_id", "station_id", "measured_at", "newest_before",
                       seconds_between(F.col("newest_before"), F.col("measured_at"))
                       .alias("delay_seconds"))

