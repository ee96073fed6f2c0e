"""Reports on saved classifier runs: predictions, per-class metrics, curves, logs.

The saved runs are ``run_probabilities`` (test scores per run and image),
``run_classes`` (each run's vocabulary) and ``train_history`` (per-epoch logs).
Every report evaluates all runs in one job, grouped by the run key, so adding
runs adds rows and tasks, not jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import evaluation as ev
from vitrine.sources.tables import RUN_KEY, read_table

THRESHOLDS = (10, 50, 100)


def predictions_from(probabilities: DataFrame, classes: DataFrame) -> DataFrame:
    """Probability vectors decoded into class ids with each run's vocabulary."""
    return ev.decode_predictions(probabilities, classes)


def predictions(spark: SparkSession, root: str) -> DataFrame:
    """Saved probability vectors decoded into class ids with each run's vocabulary."""
    return predictions_from(read_table(spark, root, "run_probabilities"), read_table(spark, root, "run_classes"))


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return ev.class_counts(predictions(spark, root))


def _report(spark: SparkSession, root: str) -> DataFrame:
    return ev.class_report(_counts(spark, root))


def _ovr(spark: SparkSession, root: str) -> DataFrame:
    return ev.one_vs_rest(_counts(spark, root))


def predict_labels(spark: SparkSession, root: str) -> DataFrame:
    """One prediction per saved score: class id, top probability and correctness."""
    return ev.predict_labels(predictions(spark, root))


def split_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy of each run, apart for products and barcodes seen in training and for new ones."""
    return ev.accuracy_by_seen(predict_labels(spark, root), read_table(spark, root, "image_vectors"))


def write_predictions(predictions_df: DataFrame, path: str, mode: str = "overwrite", dynamic: bool = False) -> None:
    """Write decoded predictions as Parquet partitioned by the run key.

    With ``dynamic`` only the runs present are replaced.
    """
    writer = predictions_df.repartition(*RUN_KEY).write.mode(mode).partitionBy(*RUN_KEY)
    (writer.option("partitionOverwriteMode", "dynamic") if dynamic else writer).parquet(path)


def gather_runs(
    spark: SparkSession,
    root: str,
    algo: str = "effnet_b5",
    task: str = "brand",
    batch_size: int = 32,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """One model's predictions at thresholds 10, 50 and 100; missing ones are skipped."""
    return ev.gather_runs(predictions(spark, root), algo, task, batch_size, thresholds)


def run_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of every saved run."""
    return ev.accuracy(predictions(spark, root)).select(*RUN_KEY, "rows", "correct", "accuracy")


def class_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of every saved run."""
    return _report(spark, root)


def averaged_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Micro, macro and support-weighted precision, recall and F1 of every saved run."""
    return ev.averaged_metrics(_report(spark, root))


def weak_classes(spark: SparkSession, root: str, threshold: float = ev.WEAK_F1) -> DataFrame:
    """Classes of each run with F1 at or below ``threshold``."""
    return ev.weak_classes(_report(spark, root), threshold)


def weak_class_support(spark: SparkSession, root: str, threshold: float = ev.WEAK_F1) -> DataFrame:
    """Train, valid and test images of each weak class of each run."""
    weak = ev.weak_classes(_report(spark, root), threshold)
    return ev.weak_class_support(weak, read_table(spark, root, "image_vectors"))


def f1_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Classes per rounded F1 of each run."""
    return ev.f1_histogram(_report(spark, root))


def support_by_f1(spark: SparkSession, root: str) -> DataFrame:
    """Mean class support per right-closed F1 bin of each run."""
    return ev.support_by_f1(_report(spark, root))


def confidence_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Test predictions per top-probability bucket of each run."""
    scores = read_table(spark, root, "run_probabilities").where(F.col("probability").isNotNull())
    return ev.confidence_histogram(scores.withColumn("confidence", F.array_max("probability")))


def confidence_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Predictions per top-probability bucket and outcome of each run."""
    return ev.confidence_by_outcome(predictions(spark, root))


def one_vs_rest_counts(spark: SparkSession, root: str) -> DataFrame:
    """tp, fp, fn and tn of every label class of each run against the rest."""
    return _ovr(spark, root).drop("n")


def roc_by_class(spark: SparkSession, root: str) -> DataFrame:
    """ROC point and area per label class of each run."""
    return ev.roc_by_class(_ovr(spark, root))


def roc_micro(spark: SparkSession, root: str) -> DataFrame:
    """Pooled ROC point and area of each run."""
    return ev.roc_micro(_ovr(spark, root))


def roc_macro(spark: SparkSession, root: str) -> DataFrame:
    """Macro-averaged ROC area of each run."""
    return ev.roc_macro(ev.roc_by_class(_ovr(spark, root)))


def pr_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall point and average precision per label class of each run."""
    return ev.pr_by_class(_ovr(spark, root))


def pr_micro(spark: SparkSession, root: str) -> DataFrame:
    """Pooled precision-recall point and average precision of each run."""
    return ev.pr_micro(_ovr(spark, root))


def best_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoint epoch of each training run: best validation accuracy, earliest on ties."""
    return ev.best_epoch(read_table(spark, root, "train_history"))


def learning_curves(spark: SparkSession, root: str) -> DataFrame:
    """Long-form loss and accuracy curves of each training run."""
    return ev.learning_curves(read_table(spark, root, "train_history"))


def model_report(
    spark: SparkSession,
    root: str,
    algo: str = "effnet_b5",
    task: str = "brand",
    batch_size: int = 32,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """All run reports of one model and task across thresholds, as one long table.

    Each row is one figure: ``report`` names the report, ``min_el`` the
    threshold, ``item`` the class or bucket it belongs to (null for run-level
    figures), ``metric`` and ``value`` the figure. Built from one predictions
    table, so the scores are decoded once for all reports.
    """
    chosen = (
        (F.col("algo") == algo)
        & (F.col("task") == task)
        & (F.col("batch_size") == batch_size)
        & F.col("min_el").isin(*thresholds)
    )
    preds = predictions(spark, root).where(chosen)
    counts = ev.class_counts(preds)
    report = ev.class_report(counts)
    ovr = ev.one_vs_rest(counts)
    roc = ev.roc_by_class(ovr)
    history = read_table(spark, root, "train_history").where(chosen)
    vectors = read_table(spark, root, "image_vectors")

    def long(df: DataFrame, name: str, item: str | None, metrics: Sequence[str]) -> DataFrame:
        item_col = F.col(item).cast("string") if item else F.lit(None).cast("string")
        base = df.select(
            F.lit(name).alias("report"),
            "min_el",
            item_col.alias("item"),
            *[F.col(m).cast("double").alias(m) for m in metrics],
        )
        return base.unpivot(["report", "min_el", "item"], list(metrics), "metric", "value")

    parts = [
        long(ev.accuracy(preds), "accuracy", None, ["rows", "correct", "accuracy"]),
        long(report, "class_report", "class", ["precision", "recall", "f1", "support"]),
        long(ev.averaged_metrics(report), "averaged", None, [
            "micro_precision", "micro_recall", "micro_f1",
            "macro_precision", "macro_recall", "macro_f1",
            "weighted_precision", "weighted_recall", "weighted_f1",
        ]),
        long(ev.weak_class_support(ev.weak_classes(report), vectors), "weak_class_support", "class",
             ["f1", "train", "valid", "test"]),
        long(ev.f1_histogram(report), "f1_histogram", "bucket_label", ["classes"]),
        long(ev.support_by_f1(report), "support_by_f1", "bin_label", ["classes", "mean_support"]),
        long(ev.confidence_by_outcome(preds).withColumn(
            "item", F.concat_ws(":", F.col("bucket").cast("string"), F.col("correct").cast("string"))
        ), "confidence_by_outcome", "item", ["rows"]),
        long(roc, "roc_by_class", "class", ["fpr", "tpr", "auc"]),
        long(ev.roc_micro(ovr), "roc_micro", None, ["fpr", "tpr", "auc"]),
        long(ev.roc_macro(roc), "roc_macro", None, ["grid_points", "auc"]),
        long(ev.pr_by_class(ovr), "pr_by_class", "class", ["precision", "recall", "ap"]),
        long(ev.pr_micro(ovr), "pr_micro", None, ["precision", "recall", "ap"]),
        long(ev.best_epoch(history), "best_epoch", None, ["epoch", "val_acc", "epochs"]),
        long(ev.learning_curves(history).withColumn(
            "item", F.concat_ws(":", F.col("epoch").cast("string"), F.col("metric"))
        ).drop("metric").withColumnRenamed("value", "logged"), "learning_curves", "item", ["logged"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
