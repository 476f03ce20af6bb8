"""What the text classifiers share: which labelled documents they learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmold.operators.sequence import broadcast_if_small

#: Of so many folds by id, the first is held out from learning.
FOLDS = 5


def held_out(id_col: str = "doc_id") -> Column:
    """True for the documents that no model learns from: CRC-32 of the id as text mod FOLDS is 0."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0


def learning_rows(docs: DataFrame, labels: DataFrame, label: str, most: int | None, text_col: str = "text", extra: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, label, text, *extra) of the labelled documents outside the held-out fold: all, or up to ``most``.

    A bound keeps what reaches the driver small. The choice is by a hash of the id, so it
    is uniform and repeatable. Labels that are null or without an id don't count.
    """
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
              .dropna().where(~held_out()).dropDuplicates(["doc_id"]))
    texts = docs.select("doc_id", F.col(text_col).alias("text"), *extra)
    if most is None:
        return texts.join(broadcast_if_small(chosen, chosen.count()), "doc_id")
    chosen = chosen.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return texts.join(F.broadcast(chosen), "doc_id")
