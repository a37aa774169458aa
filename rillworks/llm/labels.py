"""Label cleaning and holdout fold selection for the classifiers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Fold:
    """A hash-based fold: the ids whose decimal string has a CRC-32 equal to `remainder` modulo `n_folds`."""

    n_folds: int
    remainder: int

    def holds(self, id_column: str = "doc_id") -> Column:
        """Return whether the id belongs to this fold. Null ids evaluate to false."""
        return (F.crc32(F.col(id_column).cast("string")) % self.n_folds).eqNullSafe(
            self.remainder
        )


def clean_binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one `doc_id, label` row per id, dropping null ids and non-binary labels. Conflicts resolve to 1."""
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_column).cast("int").alias("label")
    )
    return (
        typed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
