"""Size-bounded training samples that are independent of the input partitioning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import materialize

# Maximum cardinality of a label column. Bounds the size of the broadcast class statistics.
MAX_CLASSES = 10_000


def stratified_sample(
    examples: DataFrame, label_col: str, sample_bytes: int
) -> DataFrame:
    """Sample distinct, untruncated texts from each class, with a sampling `weight` for each.

    Texts are selected in hash order until the class reaches its equal share of `sample_bytes`, so
    every class is represented and exceeds its quota by at most one text. A hash prefilter limits
    the shuffle to about twice the quota. `label_col` and `text` must not contain nulls.
    """
    size = F.octet_length("text") + 1
    hashed = examples.select(
        label_col, "text", (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    class_stats = materialize(
        hashed.groupBy(label_col).agg(
            F.sum(size).alias("bytes"), F.min("draw").alias("first_draw")
        )
    )
    num_classes = class_stats.count()
    if num_classes > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has {num_classes} values; at most {MAX_CLASSES} can be learned"
        )
    quota = sample_bytes / max(num_classes, 1)
    is_candidate = F.col("draw") <= F.greatest("first_draw", 2 * quota / F.col("bytes"))
    candidates = (
        hashed.join(F.broadcast(class_stats), label_col).filter(is_candidate).distinct()
    )
    bytes_before = (
        F.sum(size).over(Window.partitionBy(label_col).orderBy("draw", "text")) - size
    )
    sampled = candidates.withColumn("before", bytes_before).filter(
        F.col("before") < quota
    )
    weight = F.greatest(F.col("bytes") / quota, F.lit(1.0)).alias("weight")
    return sampled.repartition("draw").select(label_col, "text", weight)
