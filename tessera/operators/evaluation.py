"""Classifier evaluation: confusion matrices, per-class reports, deterministic splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import safe_div


def confusion_matrix(df: DataFrame, by: Sequence[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Counts per (actual, predicted) with totals: NULL stands for 'all' on that axis.

    One grouping-sets aggregate: (by, actual, predicted), (by, actual),
    (by, predicted) and (by).
    """
    keys = [*by, actual, predicted]
    sets = [[*by, actual, predicted], [*by, actual], [*by, predicted], list(by)]
    return df.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in keys]).agg(
        F.count(F.lit(1)).alias("n"))


def class_report(df: DataFrame, by: Sequence[str], actual: str, predicted: str, classes: Sequence[tuple[str, object]],
                 with_counts: bool = False) -> DataFrame:
    """Precision, recall, F1 and support per class, a support-weighted row 'weighted', and accuracy.

    ``classes`` pairs each class label with the value that stands for it.
    A ratio with a zero denominator is NULL, and counts as 0 in the weighted mean.
    """
    aggs = [F.count(F.lit(1)).alias("_all"), F.count_if(F.col(actual) == F.col(predicted)).alias("_correct")]
    for name, value in classes:
        a = F.col(actual) == F.lit(value)
        p = F.col(predicted) == F.lit(value)
        aggs += [F.count_if(a & p).alias(f"_tp_{name}"), F.count_if(~a & p).alias(f"_fp_{name}"),
                 F.count_if(a & ~p).alias(f"_fn_{name}"), F.count_if(a).alias(f"_sup_{name}")]
    counts = df.groupBy(*by).agg(*aggs)
    rows = []
    for name, _ in classes:
        tp, fp, fn, sup = (F.col(f"_{k}_{name}") for k in ("tp", "fp", "fn", "sup"))
        prec = safe_div(tp, tp + fp)
        rec = safe_div(tp, sup)
        f1 = safe_div(2 * prec * rec, prec + rec)
        rows.append(F.struct(F.lit(name).alias("class"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
                             prec.alias("precision"), rec.alias("recall"), f1.alias("f1"), sup.alias("support")))
    per_class = counts.select(*by, "_all", "_correct", F.inline(F.array(*rows)))
    weighted = per_class.groupBy(*by, "_all", "_correct").agg(
        *[F.try_divide(F.sum(F.coalesce(F.col(m), F.lit(0.0)) * F.col("support")), F.sum("support")).alias(m)
          for m in ("precision", "recall", "f1")]).select(
        *by, "_all", "_correct", F.lit("weighted").alias("class"), F.lit(None).cast("long").alias("tp"),
        F.lit(None).cast("long").alias("fp"), F.lit(None).cast("long").alias("fn"), "precision", "recall", "f1",
        F.col("_all").alias("support"))
    report = per_class.unionByName(weighted).withColumn("accuracy", safe_div("_correct", "_all"))
    cols = [*by, "class"] + (["tp", "fp", "fn"] if with_counts else []) + [
        "precision", "recall", "f1", "support", "accuracy"]
    return report.select(*cols)


def hash_split(df: DataFrame, key: str, test_share: float = 0.25, seed: str = "tessera") -> DataFrame:
    """A 'train' / 'test' column from a hash of (seed, key): independent of partitioning and order."""
    bucket = F.conv(F.substring(F.md5(F.concat(F.lit(seed), F.col(key).cast("string"))), 1, 8), 16, 10).cast("long")
    return df.withColumn("split", F.when(bucket % 10000 < int(test_share * 10000), "test").otherwise("train"))
