"""Per-client behaviour features, the abuse model and behaviour clusters.

Features are aggregates of a client's typed rows, computed with one
shuffle per grouping level (per client second, then per client), so a
crawler with a large share of all rows is combined map-side like any
other client.  Models are Spark ML estimators, trained with distributed
aggregation; scoring is a plain projection over the feature table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_requests",
    "log_hosts",
    "client_error_share",
    "auth_error_share",
    "not_found_share",
    "throttled_share",
    "server_error_share",
    "write_share",
    "mean_request_time",
    "log_peak_per_second",
    "log_rate_per_active_second",
    "log_active_seconds",
)


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def client_features(typed: DataFrame) -> DataFrame:
    """One row per non-null client_ip with the numeric behaviour features."""
    rows = typed.where(F.col("client_ip").isNotNull())
    status = F.col("status")
    per_client = rows.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("_requests"),
        F.count_distinct("host").alias("_hosts"),
        _share(status.between(400, 499)).alias("client_error_share"),
        _share(status.isin(401, 403)).alias("auth_error_share"),
        _share(status == 404).alias("not_found_share"),
        _share(status == 429).alias("throttled_share"),
        _share(status.between(500, 599)).alias("server_error_share"),
        _share(F.upper("method").isin("POST", "PUT", "PATCH", "DELETE")).alias("write_share"),
        F.coalesce(F.avg(F.col("request_time").cast("double")), F.lit(0.0)).alias(
            "mean_request_time"
        ),
    )
    per_second = (
        rows.groupBy("client_ip", F.unix_seconds("event_time").alias("_sec"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("client_ip")
        .agg(F.max("_n").alias("_peak"), F.count(F.lit(1)).alias("_active"))
    )
    return per_client.join(per_second, "client_ip").select(
        "client_ip",
        F.log1p("_requests").alias("log_requests"),
        F.log1p("_hosts").alias("log_hosts"),
        "client_error_share",
        "auth_error_share",
        "not_found_share",
        "throttled_share",
        "server_error_share",
        "write_share",
        "mean_request_time",
        F.log1p("_peak").alias("log_peak_per_second"),
        F.log1p(F.col("_requests") / F.col("_active")).alias("log_rate_per_active_second"),
        F.log1p("_active").alias("log_active_seconds"),
    )


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Each client's latest verdict by reviewed_at; on a tie 'abusive' wins."""
    order = F.struct("reviewed_at", (F.col("verdict") == "abusive").alias("_abusive"))
    return verdicts.groupBy("client_ip").agg(F.max_by("verdict", order).alias("verdict"))


def training_labels(verdicts: DataFrame) -> DataFrame:
    """(client_ip, label) with 1.0 for abusive, 0.0 for benign; 'unsure' is dropped."""
    latest = latest_verdicts(verdicts).where(F.col("verdict").isin("abusive", "benign"))
    return latest.select(
        "client_ip", (F.col("verdict") == "abusive").cast("double").alias("label")
    )


def _abuse_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features", labelCol="label", regParam=0.05, maxIter=100
            ),
        ]
    )


def _fit_abuse_model(train: DataFrame):
    """Fitted pipeline, or None when the training rows do not hold both classes."""
    classes = {r.label for r in train.select("label").distinct().collect()}
    if len(classes) < 2:
        return None
    return _abuse_pipeline().fit(train)


def abuse_scores(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on every labelled client with features; score every client in [0, 1].

    When the labelled clients with logged requests do not hold both
    verdicts, nothing can be learned and every client gets the share of
    abusive verdicts among all labels (0.5 without labels).
    """
    train = features.join(labels, "client_ip")
    model = _fit_abuse_model(train)
    if model is None:
        prior = labels.agg(F.avg("label")).first()[0]
        return features.select(
            "client_ip", F.lit(0.5 if prior is None else float(prior)).alias("abuse_score")
        )
    scored = model.transform(features)
    return scored.select(
        "client_ip", vector_to_array("probability")[1].alias("abuse_score")
    )


def abuse_holdout_auc(
    features: DataFrame, labels: DataFrame, train_share: float = 0.7, seed: int = 7
) -> DataFrame:
    """Area under the ROC curve on a held-out share of the labelled clients.

    One row: auc (null when either part lacks a class), train_clients,
    test_clients.
    """
    labelled = features.join(labels, "client_ip")
    train, test = labelled.randomSplit([train_share, 1.0 - train_share], seed=seed)
    model = _fit_abuse_model(train)
    test_classes = {r.label for r in test.select("label").distinct().collect()}
    auc = None
    if model is not None and len(test_classes) == 2:
        auc = float(
            BinaryClassificationEvaluator(
                rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
            ).evaluate(model.transform(test))
        )
    spark = features.sparkSession
    return spark.createDataFrame(
        [(auc, train.count(), test.count())],
        "auc double, train_clients bigint, test_clients bigint",
    )


def behaviour_clusters(features: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """K-means clusters of clients with a behaviour name per cluster.

    Names follow the cluster centres: the highest client-error share is
    scanning, then the highest request rate crawling, then the highest write
    share api, and the rest browsing.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    clustered = model.transform(features)
    centres = (
        clustered.groupBy("cluster")
        .agg(
            F.avg("client_error_share").alias("err"),
            F.avg("log_rate_per_active_second").alias("rate"),
            F.avg("write_share").alias("write"),
        )
        .collect()
    )
    names: dict[int, str] = {}
    remaining = list(centres)
    for behaviour, key in (("scanning", "err"), ("crawling", "rate"), ("api", "write")):
        if not remaining:
            break
        best = max(remaining, key=lambda r: r[key])
        names[best["cluster"]] = behaviour
        remaining.remove(best)
    for r in remaining:
        names[r["cluster"]] = "browsing"
    mapping = F.create_map(*[x for c, n in names.items() for x in (F.lit(c), F.lit(n))])
    return clustered.select(
        "client_ip",
        F.col("cluster").cast("int").alias("cluster"),
        mapping[F.col("cluster")].alias("behaviour"),
        *[F.col(f) for f in FEATURES],
    )


def burst_rule_precision(verdicts: DataFrame, client_bursts: DataFrame) -> DataFrame:
    """Labelled clients counted by (alerted by the burst rule, verdict)."""
    labels = latest_verdicts(verdicts).where(F.col("verdict").isin("abusive", "benign"))
    alerted = client_bursts.where(F.col("client_ip").isNotNull()).select("client_ip").distinct()
    flagged = labels.join(
        alerted.withColumn("alerted", F.lit(True)), "client_ip", "left"
    ).select(F.coalesce("alerted", F.lit(False)).alias("alerted"), "verdict")
    return flagged.groupBy("alerted", "verdict").agg(F.count(F.lit(1)).alias("clients"))


# Reference SQL (DuckDB) for the burst-rule comparison, used by tests.
def _burst_rule_precision_sql() -> str:
    from accessflow.operators.monitors import CLIENT_BURSTS_SQL

    return f"""
WITH bursts AS ({CLIENT_BURSTS_SQL}),
labels AS (
  SELECT client_ip,
    first(verdict ORDER BY reviewed_at DESC, (verdict = 'abusive') DESC) AS verdict
  FROM client_verdicts GROUP BY client_ip),
alerted AS (SELECT DISTINCT client_ip FROM bursts WHERE client_ip IS NOT NULL)
SELECT a.client_ip IS NOT NULL AS alerted, l.verdict, count(*) AS clients
FROM labels l LEFT JOIN alerted a ON l.client_ip = a.client_ip
WHERE l.verdict IN ('abusive', 'benign')
GROUP BY ALL
"""


BURST_RULE_PRECISION_SQL = _burst_rule_precision_sql()
