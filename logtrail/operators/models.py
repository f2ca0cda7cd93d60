"""Behaviour models learned from the whole history: login surprise, session clusters, rare traces.

Each model is built from grouped counts (partial aggregations) and applied
with joins, or fitted with Spark MLlib, so training and scoring stay
distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrail.operators.ordered import with_previous
from logtrail.operators.sessions import EVENT_ORDER, time_bucket
from logtrail.session import materialize


def login_hour_anomaly(loadable_logins: DataFrame, threshold_bits: float = 10.0) -> DataFrame:
    """Score each login by how unusual its hour of day and its host are for the user.

    The user's other logins (the login itself left out) give Laplace-smoothed
    probabilities of the hour among 24 and of the host among the user's hosts
    plus one slot for a host never seen.  ``score`` is the surprise in bits,
    ``-log2 P(hour) - log2 P(host)``; ``unusual`` marks scores of at least
    ``threshold_bits``.
    """
    logins = (loadable_logins.select("value", "username", "node", "epoch_ms", "epoch_sec").distinct()
              .withColumn("hour", (F.pmod(F.col("epoch_sec"), F.lit(86400)) / 3600).cast("int")))
    per_user = logins.groupBy("username").agg(F.count(F.lit(1)).alias("user_logins"),
                                              F.count_distinct("node").alias("user_hosts"))
    per_hour = logins.groupBy("username", "hour").agg(F.count(F.lit(1)).alias("hour_logins"))
    per_host = logins.groupBy("username", "node").agg(F.count(F.lit(1)).alias("host_logins"))
    joined = logins.join(per_user, "username").join(per_hour, ["username", "hour"]) \
        .join(per_host, ["username", "node"])
    others = F.col("user_logins") - 1
    p_hour = F.col("hour_logins") / (others + 24)
    p_host = F.col("host_logins") / (others + F.col("user_hosts") + 1)
    score = -(F.log2(p_hour) + F.log2(p_host))
    return joined.select("username", "node", F.timestamp_millis("epoch_ms").alias("login_time"), "hour",
                         "user_logins", "hour_logins", "host_logins", score.alias("score"),
                         (score >= threshold_bits).alias("unusual"))


def transition_model(transitions: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Smoothed log-probabilities ``ln P(to | from)`` of the transitions that occur."""
    counts = transitions.groupBy("from_type", "to_type").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("from_type").agg(F.sum("n").alias("total"))
    states = counts.select(F.col("to_type").alias("t")).distinct().count() + 1
    return counts.join(totals, "from_type").select(
        "from_type", "to_type",
        F.log((F.col("n") + smoothing) / (F.col("total") + smoothing * states)).alias("logp"))


def rare_trace_scoring(span_events: DataFrame, rare_share: float = 0.01) -> DataFrame:
    """Score each session's event sequence under a chain model trained on all sessions.

    Each session's first event is a transition from ``START``.  The mean log
    probability per transition is the score; sessions in the lowest
    ``rare_share`` of scores are flagged ``rare``.
    """
    ordered = with_previous(span_events, ["node", "session_id"], EVENT_ORDER, [], time_bucket())
    steps = ordered.select("node", "session_id",
                           F.coalesce(F.col("prev.type"), F.lit("START")).alias("from_type"),
                           F.coalesce(F.col("type"), F.lit("")).alias("to_type"))
    model = transition_model(steps)
    scored = (steps.join(model.select("from_type", "to_type", "logp"),
                         ["from_type", "to_type"]))
    sessions = (scored.groupBy("node", "session_id")
                .agg(F.count(F.lit(1)).alias("transitions"), F.sum("logp").alias("log_likelihood"))
                .withColumn("mean_log_likelihood", F.col("log_likelihood") / F.col("transitions")))
    cut = sessions.agg(F.percentile_approx("mean_log_likelihood", rare_share, 10_000).alias("_cut")) \
        .withColumn("_k", F.lit(1))
    return (sessions.withColumn("_k", F.lit(1)).join(F.broadcast(cut), "_k")
            .select("node", "session_id", "transitions", "log_likelihood", "mean_log_likelihood",
                    (F.col("mean_log_likelihood") <= F.col("_cut")).alias("rare")))


TYPE_SLOTS = 32


def session_features(span_events: DataFrame) -> DataFrame:
    """Per session: size, length and the share of each hashed event-type slot."""
    slot = F.pmod(F.hash(F.coalesce(F.col("type"), F.lit(""))), F.lit(TYPE_SLOTS))
    per_slot = (span_events.groupBy("node", "session_id", slot.alias("slot"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("epoch_ms").alias("_s"), F.max("epoch_ms").alias("_e")))
    sessions = per_slot.groupBy("node", "session_id").agg(
        F.sum("n").alias("events"), ((F.max("_e") - F.min("_s")) / 1000.0).alias("duration_seconds"),
        F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("_slots"))
    shares = F.transform(F.sequence(F.lit(0), F.lit(TYPE_SLOTS - 1)),
                         lambda i: F.coalesce(F.element_at("_slots", i), F.lit(0)) / F.col("events"))
    features = F.concat(F.array(F.log1p("events"), F.log1p("duration_seconds")), shares)
    return sessions.select("node", "session_id", "events", "duration_seconds", features.alias("features"))


def session_clusters(span_events: DataFrame, k: int = 8, seed: int = 7, outlier_share: float = 0.01
                     ) -> DataFrame:
    """Cluster sessions by event-type mix, size and length with k-means (Spark MLlib).

    Every feature is scaled to the same spread first, so the mix counts as much
    as size and length.  Scaling, fitting and placing all read the features, so
    these are kept in a table and the events are read once.

    Each session gets its cluster, its distance to the cluster centre, and
    ``odd`` when that distance is in the top ``outlier_share`` of its cluster.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.functions import array_to_vector, vector_to_array

    raw = materialize(session_features(span_events), "session-features").withColumn("raw", array_to_vector("features"))
    scaler = StandardScaler(inputCol="raw", outputCol="v").fit(raw)
    feats = scaler.transform(raw).withColumn("features", vector_to_array("v"))
    model = KMeans(k=k, seed=seed, featuresCol="v", predictionCol="cluster", maxIter=30).fit(feats)
    centres = [[float(x) for x in c] for c in model.clusterCenters()]
    assigned = model.transform(feats)
    centre = F.element_at(F.array(*[F.array(*[F.lit(x) for x in c]) for c in centres]), F.col("cluster") + 1)
    distance = F.sqrt(F.aggregate(F.zip_with("features", centre, lambda a, b: (a - b) * (a - b)),
                                  F.lit(0.0), lambda acc, x: acc + x))
    placed = assigned.select("node", "session_id", "events", "duration_seconds",
                             F.col("cluster").cast("int").alias("cluster"), distance.alias("distance"))
    cuts = placed.groupBy("cluster").agg(
        F.percentile_approx("distance", 1 - outlier_share, 10_000).alias("_cut"))
    return placed.join(F.broadcast(cuts), "cluster").select(
        "node", "session_id", "events", "duration_seconds", "cluster", "distance",
        (F.col("distance") > F.col("_cut")).alias("odd"))
