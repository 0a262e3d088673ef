"""Evaluation of (label, prediction) pairs: confusion counts, accuracy,
precision, recall and areas under the ROC curve.

Count-based metrics are one aggregate with conditional sums (partial
aggregation, no shuffle of the pairs).  The exact area under the ROC curve
of a real-valued score uses Spark ML's evaluator with binning disabled,
which sorts the distinct scores range-partitioned across the cluster; the
binned area aggregates pairs into a bounded number of quantile buckets.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, functions as F


def _count(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def confusion_counts(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``tn, fp, fn, tp`` (bigint)."""
    lab, pred = F.col(label), F.col(prediction)
    return pairs.agg(
        _count((lab == 0.0) & (pred == 0.0)).alias("tn"),
        _count((lab == 0.0) & (pred == 1.0)).alias("fp"),
        _count((lab == 1.0) & (pred == 0.0)).alias("fn"),
        _count((lab == 1.0) & (pred == 1.0)).alias("tp"),
    )


def confusion_matrix(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows ``actual, predicted, pairs``, empty cells included."""
    counts = confusion_counts(pairs, label, prediction)
    return counts.select(
        F.explode(F.array(
            *[
                F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("pairs"))
                for a, p, c in ((0.0, 0.0, "tn"), (0.0, 1.0, "fp"), (1.0, 0.0, "fn"), (1.0, 1.0, "tp"))
            ]
        )).alias("c")
    ).select("c.actual", "c.predicted", "c.pairs")


def _metric_columns(zero_when_empty: bool) -> dict[str, F.Column]:
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    actual0, actual1 = tn + fp, fn + tp
    pred0, pred1 = tn + fn, fp + tp
    total = actual0 + actual1

    def ratio(num, den, present):
        value = F.when(den > 0, num / den).otherwise(F.lit(0.0))
        return value if zero_when_empty else F.when(present, value)

    recall0 = ratio(tn, actual0, actual0 > 0)
    recall1 = ratio(tp, actual1, actual1 > 0)
    auroc = (recall0 + recall1) / F.lit(2.0)
    if not zero_when_empty:
        auroc = F.when((actual0 > 0) & (actual1 > 0), auroc)
    return {
        "tn": tn, "fp": fp, "fn": fn, "tp": tp,
        "accuracy": ratio(tn + tp, total, total > 0),
        "precision_0": ratio(tn, pred0, actual0 > 0),
        "precision_1": ratio(tp, pred1, actual1 > 0),
        "recall_0": recall0,
        "recall_1": recall1,
        "auroc_hard": auroc,
    }


def evaluation_report(
    pairs: DataFrame, label: str = "label", prediction: str = "prediction", zero_when_empty: bool = False
) -> DataFrame:
    """``metric, value`` rows: tn, fp, fn, tp, accuracy, precision and recall per
    class, and the hard AUROC (TPR + TNR) / 2.  A metric about an absent class
    is null, or 0.0 with ``zero_when_empty``."""
    metrics = _metric_columns(zero_when_empty)
    wide = confusion_counts(pairs, label, prediction).select(
        *[v.cast("double").alias(k) for k, v in metrics.items()]
    )
    return wide.unpivot([], list(metrics), "metric", "value")


def accuracy(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``pairs`` and ``accuracy`` (null without pairs)."""
    return pairs.agg(
        F.count("*").alias("pairs"),
        F.try_divide(_count(F.col(label) == F.col(prediction)).cast("double"), F.count("*").cast("double")).alias(
            "accuracy"
        ),
    )


def _per_class(pairs: DataFrame, label: str, prediction: str, name: str) -> DataFrame:
    m = _metric_columns(zero_when_empty=False)
    wide = confusion_counts(pairs, label, prediction).select(
        (F.col("tn") + F.col("fp")).alias("n0"), (F.col("fn") + F.col("tp")).alias("n1"),
        m[f"{name}_0"].alias("m0"), m[f"{name}_1"].alias("m1"),
    )
    rows = wide.select(F.explode(F.array(
        *[
            F.struct(F.lit(k).alias("class_value"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias(name))
            for i, k in ((0, 0.0), (1, 1.0))
        ]
    )).alias("r")).select("r.*")
    return rows.where(F.col("n") > 0).drop("n")


def precision_by_class(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``class_value, precision`` for each class among the actual labels (0.0 if never predicted)."""
    return _per_class(pairs, label, prediction, "precision")


def recall_by_class(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``class_value, recall`` for each class among the actual labels."""
    return _per_class(pairs, label, prediction, "recall")


def auroc_hard(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row ``auroc``: area under the ROC curve of 0/1 predictions, (TPR + TNR) / 2."""
    m = _metric_columns(zero_when_empty=False)
    return confusion_counts(pairs, label, prediction).select(m["auroc_hard"].alias("auroc"))


def class_counts(pairs: DataFrame, label: str = "label"):
    row = pairs.agg(_count(F.col(label) == 1.0).alias("p"), _count(F.col(label) != 1.0).alias("n")).first()
    return int(row["p"]), int(row["n"])


def auroc_exact(pairs: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row ``positives, negatives, auroc``: the probability that a random
    positive outscores a random negative, ties counting one half; null when a
    class is absent."""
    spark = pairs.sparkSession
    positives, negatives = class_counts(pairs, label)
    value = None
    if positives and negatives:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
        )
        value = float(evaluator.evaluate(pairs.select(F.col(score).cast("double"), F.col(label).cast("double"))))
    return spark.createDataFrame([(positives, negatives, value)], "positives bigint, negatives bigint, auroc double")


def auroc_binned(pairs: DataFrame, label: str = "label", score: str = "score", bins: int = 2000) -> DataFrame:
    """One row ``positives, negatives, auroc`` from at most ``bins`` score buckets.

    Bucket edges are approximate quantiles; pairs in one bucket count as ties,
    so the error is bounded by the share of positive-negative pairs sharing a
    bucket.  Exact values are their own bucket edges, so a heavily repeated
    score is never split.  Everything after the quantile pass is an aggregate
    of at most ``bins`` rows.
    """
    quantiles = [i / bins for i in range(1, bins)]
    edges = pairs.select(F.percentile_approx(F.col(score).cast("double"), quantiles, 10 * bins).alias("q")).first()["q"]
    splits = [float("-inf")] + sorted({float(e) for e in (edges or [])}) + [float("inf")]
    # Bucket j holds scores in [splits[j], splits[j+1]); a repeated edge value gets its own bucket.
    exact = Bucketizer(splits=splits, inputCol="_s", outputCol="_b", handleInvalid="keep")
    scored = exact.transform(pairs.select(F.col(score).cast("double").alias("_s"), F.col(label).alias("_l")))
    per_bin = scored.groupBy("_b").agg(
        _count(F.col("_l") == 1.0).alias("_pos"), _count(F.col("_l") != 1.0).alias("_neg")
    )
    below = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)  # at most `bins` rows
    area = per_bin.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    return area.agg(
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.try_divide(
            F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / F.lit(2.0))),
            F.sum("_pos").cast("double") * F.sum("_neg").cast("double"),
        ).alias("auroc"),
    ).select(
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("auroc")).alias("auroc"),
    )
