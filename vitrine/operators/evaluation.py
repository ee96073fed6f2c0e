"""Evaluation of classifier and matcher runs from hard predictions.

Every report is grouped by ``by`` (the run key, or backbone and method for
matching) so that one job evaluates all runs together. All per-class counts
come from a single aggregate: each prediction contributes one row for its true
class and one for its predicted class, combined map-side before the shuffle.
Curves (ROC, precision-recall) use hard predictions, so each class curve has
one inner point and its area has a closed form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.tables import RUN_KEY

WEAK_F1 = 0.8
# Thresholds a class's F1 passes on its way to a bucket of the rounded-F1
# histogram: ">=" at 0.05, 0.45, 0.55, 0.65 and 0.75, ">" at 0.15, 0.25, 0.35,
# 0.85 and 0.95 (this reproduces Python's round(f1, 1) on binary doubles).
F1_LADDER = (
    (0.05, ">="),
    (0.15, ">"),
    (0.25, ">"),
    (0.35, ">"),
    (0.45, ">="),
    (0.55, ">="),
    (0.65, ">="),
    (0.75, ">="),
    (0.85, ">"),
    (0.95, ">"),
)
# Right-closed F1 bin edges (0, 0.1], (0.1, 0.2], ..., (0.9, 1].
F1_EDGES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def _safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0 when ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def _null_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


# --- predictions ----------------------------------------------------------------


def top_position(probability: str = "probability") -> Column:
    """0-based position of the first largest value of an array."""
    p = F.col(probability)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def decode_predictions(probabilities: DataFrame, classes: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Turn saved probability vectors into class ids with each run's vocabulary.

    Rows without a vector are dropped; the first position of the largest value
    wins ties. Adds ``prediction``, ``confidence`` and ``correct``.
    """
    keys = list(by)
    vocab = classes.select(*keys, "class_index", "class_id").dropDuplicates([*keys, "class_index"])
    scored = probabilities.where(F.col("probability").isNotNull()).withColumns(
        {"class_index": top_position(), "confidence": F.array_max("probability")}
    )
    joined = scored.join(vocab, [*keys, "class_index"], "left")
    return joined.withColumns(
        {
            "prediction": F.col("class_id"),
            "correct": F.coalesce(F.col("class_id") == F.col("label"), F.lit(False)),
        }
    ).drop("class_id", "class_index")


def predict_labels(predictions: DataFrame) -> DataFrame:
    """The columns of a saved prediction table."""
    return predictions.select(
        "score_id", *RUN_KEY, "path", "label", "prediction", "confidence", "correct"
    )


def gather_runs(
    predictions: DataFrame, algo: str, task: str, batch_size: int, thresholds: Sequence[int] = (10, 50, 100)
) -> DataFrame:
    """One model's predictions at the given thresholds; missing thresholds are skipped."""
    chosen = (
        (F.col("algo") == algo)
        & (F.col("task") == task)
        & (F.col("batch_size") == batch_size)
        & F.col("min_el").isin(*thresholds)
    )
    return predictions.where(chosen).select("min_el", "path", "label", "prediction")


# --- per-class counts ------------------------------------------------------------


def class_counts(predictions: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Per group and class (union of labels and predictions): ``tp, fp, fn, support``.

    Also ``n`` (the group's rows) and ``is_label`` (the class occurs as a label).
    """
    keys = list(by)
    correct = (F.col("label") == F.col("prediction")).cast("int")
    sides = F.array(
        F.struct(F.col("label").alias("class"), F.lit(1).alias("as_label"), correct.alias("hit")),
        F.struct(F.col("prediction").alias("class"), F.lit(0).alias("as_label"), F.lit(0).alias("hit")),
    )
    long = predictions.select(*keys, F.explode(sides).alias("s")).select(*keys, "s.*").where(F.col("class").isNotNull())
    per = long.groupBy(*keys, "class").agg(
        F.sum("hit").cast("long").alias("tp"),
        F.sum("as_label").cast("long").alias("support"),
        F.sum(1 - F.col("as_label")).cast("long").alias("predicted"),
    )
    totals = predictions.groupBy(*keys).agg(F.count("*").alias("n"))
    return per.join(totals, keys, "inner").select(
        *keys,
        "class",
        "tp",
        (F.col("predicted") - F.col("tp")).alias("fp"),
        (F.col("support") - F.col("tp")).alias("fn"),
        "support",
        "n",
        (F.col("support") > 0).alias("is_label"),
    )


def class_report(counts: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Precision, recall, F1 and support per group and class; 0 where undefined."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        *by,
        "class",
        "tp",
        "fp",
        "fn",
        _safe_ratio(tp, tp + fp).alias("precision"),
        _safe_ratio(tp, tp + fn).alias("recall"),
        _safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        "support",
    )


def accuracy(predictions: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Rows, correct rows and their share per group."""
    hit = (F.col("label") == F.col("prediction")).cast("int")
    agg = predictions.groupBy(*by).agg(
        F.count("*").alias("rows"), F.coalesce(F.sum(hit), F.lit(0)).cast("long").alias("correct")
    )
    return agg.withColumn("accuracy", F.col("correct") / F.col("rows"))


def averaged_metrics(report: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Micro, macro and support-weighted precision, recall and F1 per group."""
    tp, fp, fn, sup = F.sum("tp"), F.sum("fp"), F.sum("fn"), F.sum("support")

    def weighted(c: str) -> Column:
        return _safe_ratio(F.sum(F.col(c) * F.col("support")), sup)

    return report.groupBy(*by).agg(
        _safe_ratio(tp, tp + fp).alias("micro_precision"),
        _safe_ratio(tp, tp + fn).alias("micro_recall"),
        _safe_ratio(2 * tp, 2 * tp + fp + fn).alias("micro_f1"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        weighted("precision").alias("weighted_precision"),
        weighted("recall").alias("weighted_recall"),
        weighted("f1").alias("weighted_f1"),
    )


def weak_classes(report: DataFrame, threshold: float = WEAK_F1, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Classes whose F1 is at or below ``threshold``."""
    return report.where(F.col("f1") <= threshold).select(*by, "class", "f1", "support")


def weak_class_support(weak: DataFrame, vectors: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Distinct train, valid and test images of each weak class of each run.

    The run's ``task`` names the vector head whose labels are counted.
    """
    images = vectors.select("head", "label", "split", "path").distinct()
    per_split = images.groupBy("head", "label").agg(
        *[F.count_if(F.col("split") == s).alias(s) for s in ("train", "valid", "test")]
    )
    joined = weak.join(
        per_split,
        (weak["task"] == per_split["head"]) & (weak["class"] == per_split["label"]),
        "left",
    )
    return joined.select(
        *[weak[c] for c in by],
        weak["class"],
        weak["f1"],
        *[F.coalesce(per_split[s], F.lit(0)).cast("long").alias(s) for s in ("train", "valid", "test")],
    )


def f1_bucket(f1: str = "f1") -> Column:
    """Rounded-F1 bucket 0..10 by the threshold ladder."""
    c = F.col(f1)
    steps = [(c >= t) if op == ">=" else (c > t) for t, op in F1_LADDER]
    total = F.lit(0)
    for s in steps:
        total = total + s.cast("int")
    return total


def f1_histogram(report: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Classes per rounded-F1 bucket, labelled ``0-9`` to ``90-99`` and ``100``."""
    bucket = F.col("bucket")
    label = F.when(bucket == 10, F.lit("100")).otherwise(
        F.concat((bucket * 10).cast("string"), F.lit("-"), (bucket * 10 + 9).cast("string"))
    )
    hist = report.withColumn("bucket", f1_bucket().cast("int")).groupBy(*by, "bucket").agg(
        F.count("*").alias("classes")
    )
    return hist.select(*by, "bucket", label.alias("bucket_label"), "classes")


def support_by_f1(report: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Mean support per right-closed F1 bin; F1 of 0 is in no bin."""
    f1 = F.col("f1")
    bin_ = F.lit(0)
    for e in F1_EDGES:
        bin_ = bin_ + (f1 > e).cast("int")
    binned = report.where(f1 > 0).withColumn("bin", bin_.cast("int"))
    agg = binned.groupBy(*by, "bin").agg(F.count("*").alias("classes"), F.avg("support").alias("mean_support"))
    label = F.format_string("(%.1f, %.1f]", F.col("bin") / 10.0, (F.col("bin") + 1) / 10.0)
    return agg.select(*by, "bin", label.alias("bin_label"), "classes", "mean_support")


# --- confidence -------------------------------------------------------------------


def confidence_bucket(top: str = "confidence") -> Column:
    """Top probability rounded to a tenth: half-to-even of the float32 product ``top * 10``."""
    product = F.col(top).cast("float") * F.lit(10.0).cast("float")
    return F.rint(product.cast("double")).cast("int")


def confidence_histogram(predictions: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Rows per top-probability bucket with the bucket's bounds."""
    hist = predictions.withColumn("bucket", confidence_bucket()).groupBy(*by, "bucket").agg(
        F.count("*").alias("rows")
    )
    centre = F.col("bucket") / 10.0
    return hist.select(
        *by,
        "bucket",
        F.greatest(F.lit(0.0), centre - 0.05).alias("lower"),
        F.least(F.lit(1.0), centre + 0.05).alias("upper"),
        "rows",
    )


def confidence_by_outcome(predictions: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Rows per top-probability bucket and outcome (correct or wrong)."""
    return (
        predictions.withColumn("bucket", confidence_bucket())
        .groupBy(*by, "bucket", "correct")
        .agg(F.count("*").alias("rows"))
    )


# --- one-vs-rest curves -----------------------------------------------------------


def one_vs_rest(counts: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """``tp, fp, fn, tn`` of each label class against the rest.

    Predicted classes that never occur as labels get no row (their false
    positives count for no class).
    """
    tn = F.col("n") - F.col("tp") - F.col("fp") - F.col("fn")
    return counts.where(F.col("is_label")).select(*by, "class", "tp", "fp", "fn", tn.alias("tn"), "n")


def roc_by_class(ovr: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """ROC point ``(fpr, tpr)`` and area ``(1 + tpr - fpr) / 2`` per label class."""
    fpr = _null_ratio(F.col("fp"), F.col("fp") + F.col("tn"))
    tpr = _null_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return ovr.select(*by, "class", fpr.alias("fpr"), tpr.alias("tpr")).withColumn(
        "auc", (1 + F.col("tpr") - F.col("fpr")) / 2
    )


def roc_micro(ovr: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Pooled ROC point and area over all label-class indicators of a group."""
    tp, fp, fn, tn = F.sum("tp"), F.sum("fp"), F.sum("fn"), F.sum("tn")
    pooled = ovr.groupBy(*by).agg(_null_ratio(fp, fp + tn).alias("fpr"), _null_ratio(tp, tp + fn).alias("tpr"))
    return pooled.withColumn("auc", (1 + F.col("tpr") - F.col("fpr")) / 2)


def roc_macro(roc: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Macro ROC area: class curves averaged on the shared FPR grid, then integrated.

    Each class curve ``(0,0), (f,t), (1,1)`` is linear between grid points, so the
    trapezoid area of the mean curve is the mean of the class areas, except that
    at ``x = 1`` a class with ``f = 1`` counts its upper point 1: it adds
    ``(1 - t)(1 - x')/2`` with ``x'`` the largest grid value below 1. The grid is
    the distinct class FPRs plus 0 and 1. Groups with an undefined FPR give null.
    """
    f, t = F.col("fpr"), F.col("tpr")
    below_one = F.max(F.when(f < 1, f))
    agg = roc.groupBy(*by).agg(
        F.count("*").alias("__c"),
        F.count_if(f.isNull()).alias("__undefined"),
        F.avg("auc").alias("__mean_auc"),
        F.sum(F.when(f == 1, 1 - t).otherwise(F.lit(0.0))).alias("__lift"),
        F.coalesce(below_one, F.lit(0.0)).alias("__xprev"),
        F.count_distinct(F.when((f > 0) & (f < 1), f)).alias("__inner"),
    )
    auc = F.col("__mean_auc") + F.col("__lift") * (1 - F.col("__xprev")) / (2 * F.col("__c"))
    return agg.select(
        *by,
        (F.col("__inner") + 2).cast("int").alias("grid_points"),
        F.when(F.col("__undefined") == 0, auc).alias("auc"),
    )


def pr_by_class(ovr: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Precision-recall point and average precision per label class."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = _safe_ratio(tp, tp + fp)
    recall = _null_ratio(tp, tp + fn)
    ap = recall * precision + (1 - recall) * (tp + fn) / F.col("n")
    return ovr.select(*by, "class", precision.alias("precision"), recall.alias("recall"), ap.alias("ap"))


def pr_micro(ovr: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Pooled precision-recall point and average precision over the label classes."""
    tp, fp, fn = F.sum("tp"), F.sum("fp"), F.sum("fn")
    pooled = ovr.groupBy(*by).agg(
        _safe_ratio(tp, tp + fp).alias("precision"),
        _null_ratio(tp, tp + fn).alias("recall"),
        ((tp + fn) / (F.max("n") * F.count("*"))).alias("__prevalence"),
    )
    ap = F.col("recall") * F.col("precision") + (1 - F.col("recall")) * F.col("__prevalence")
    return pooled.select(*by, "precision", "recall", ap.alias("ap"))


# --- training logs ----------------------------------------------------------------

HISTORY_METRICS = ("loss", "val_loss", "acc", "val_acc")


def best_epoch(history: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Per run: the logged epoch with the best ``val_acc``, earliest on ties."""
    logs = history.dropDuplicates()
    row = F.struct("epoch", "loss", "acc", "val_loss", "val_acc")
    rank = F.struct(F.col("val_acc"), (-F.col("epoch")).alias("neg_epoch"))
    best = logs.where(F.col("val_acc").isNotNull()).groupBy(*by).agg(F.max_by(row, rank).alias("best"))
    epochs = logs.groupBy(*by).agg(F.count_distinct("epoch").cast("int").alias("epochs"))
    return best.join(epochs, list(by), "inner").select(*by, "best.*", "epochs")


def learning_curves(history: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Long-form curves: one row per run, epoch and logged metric value."""
    logs = history.dropDuplicates()
    long = logs.unpivot([*by, "epoch"], list(HISTORY_METRICS), "metric", "value")
    return long.where(F.col("value").isNotNull())


def accuracy_by_seen(predictions: DataFrame, vectors: DataFrame) -> DataFrame:
    """Accuracy per run and ``seen``: how far training already knew what a test image shows.

    ``product``: a training image is of the same listing; ``barcode``: one shares a
    barcode with it; ``new``: neither. A model that only remembers products does
    well on the first kind alone.
    """
    product = F.substring_index("path", "/", 1).alias("product")
    train = vectors.where(F.col("split") == "train")
    products = train.select(product, F.lit(True).alias("same_product")).distinct()
    barcodes = train.select("barcoded_product_id").distinct()
    known = vectors.select("path", "barcoded_product_id").distinct().join(barcodes, "barcoded_product_id", "left_semi")
    known = known.select("path", F.lit(True).alias("same_barcode")).distinct()
    tagged = predictions.select(*RUN_KEY, "path", "correct", product).join(products, "product", "left").join(known, "path", "left")
    seen = F.when(F.col("same_product"), "product").when(F.col("same_barcode"), "barcode").otherwise("new")
    correct = F.count_if("correct")
    return tagged.groupBy(*RUN_KEY, seen.alias("seen")).agg(
        F.count("*").alias("images"), correct.alias("correct"), (correct / F.count("*")).alias("accuracy")
    )
