"""Size-limited samples of labelled texts for model training, and fold assignment for evaluation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatehouse.llm.joins import LookupTable, prepare_join_side
from slatehouse.operators.keyed import top_n_per_key
from slatehouse.sources.scratch import temporary_table


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of whole texts per label and of characters across all labels."""

    texts_per_label: int
    characters: int


def sample_texts(documents: DataFrame, labels: DataFrame, limits: SampleLimits) -> dict:
    """Sample a list of document texts for each ``label`` in ``labels`` (``doc_id``, ``label``).

    The character budget is split evenly across labels. Sampling uses a hash of the id, so it does
    not depend on the partitioning. Null labels and null or empty texts are skipped.
    """
    labels = labels.select("doc_id", "label").dropna()
    counts = prepare_join_side(
        labels.groupBy("label").agg(F.count_distinct("doc_id").alias("ids"))
    )
    # Downsample by hash first so that a frequent label does not send all its rows to one task.
    unit_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = labels.join(counts, "label").filter(
        unit_hash * F.col("ids") < 2 * limits.texts_per_label
    )
    sampled = top_n_per_key(
        candidates.distinct(), ["label"], [unit_hash, "doc_id"], limits.texts_per_label
    )

    label_budget = limits.characters // max(counts.count(), 1)
    length = F.length("text")
    lookup = LookupTable(sampled.drop("ids"), "doc_id")
    texts = lookup.concerning(documents.select("doc_id", "text")).join(
        lookup.rows, "doc_id"
    )
    with temporary_table(texts.withColumn("length", length)) as texts:
        texts = texts.filter(F.col("length").between(1, label_budget))
        running_length = F.sum("length").over(
            Window.partitionBy("label").orderBy("place")
        )
        in_budget = texts.select("label", "place", running_length.alias("so_far"))
        in_budget = in_budget.filter(F.col("so_far") <= label_budget)
        rows = texts.join(in_budget, ["label", "place"], "left_semi").select(
            "label", "place", "text"
        )
        sample: dict = {}
        for label, _, text in sorted(set(rows.collect())):
            sample.setdefault(label, []).append(text)
    return sample


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Return a document's zero-based fold: the CRC-32 of its id string, modulo ``num_folds``."""
    return F.crc32(F.col(id_col).cast("string")) % num_folds
