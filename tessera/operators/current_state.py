"""A current-state table kept up to date by merging batches by key.

A merge reduces the batch to one row per key, combines it with the stored
rows of the buckets that it touches and rewrites only these.  A batch that has
been merged is skipped, so replaying it (after a failure, or by mistake)
changes nothing, and a crash before the commit leaves the previous version
current.

The combine step must be associative and commutative, so that merging
batches in any grouping and order gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.bucketed_table import BucketedTable
from tessera.session import stored


class CurrentStateTable:
    """Keyed state stored under ``path``.

    ``reduce`` turns rows into one row per key (it is applied to a batch, and
    to the union of the stored rows with a reduced batch); ``finish``
    turns the stored form into the published form.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        reduce: Callable[[DataFrame], DataFrame],
        finish: Callable[[DataFrame], DataFrame] | None = None,
        buckets: int = 16,
    ):
        self.table = BucketedTable(spark, path, keys, buckets)
        self.reduce = reduce
        self.finish = finish or (lambda df: df)

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge one batch; returns False when the batch was merged before."""
        if self.table.has(batch_id):
            return False
        if self.table.is_new():
            # Nothing to combine with: the batch goes straight to its buckets.
            self.table.replace(self.reduce(batch), range(self.table.buckets), batch_id)
            return True
        reduced = stored(self.reduce(batch), "merged_batch")
        touched = self.table.touched(reduced)
        current = self.table.read(touched)
        self.table.replace(self.reduce(current.unionByName(reduced)), touched, batch_id)
        return True

    def read(self) -> DataFrame:
        """The published table at the current version."""
        rows = self.table.read()
        if rows is None:
            raise ValueError(f"no batch has been merged into {self.table.path}")
        return self.finish(rows)
