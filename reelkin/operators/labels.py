"""Putting names to the ids of a short result."""

from pyspark.sql import DataFrame

from reelkin.storage.scratch import materialize


def attach_labels(result: DataFrame, labels: DataFrame, *key: str) -> DataFrame:
    """Add the columns of ``labels``, which has one row per key; null where a key is missing.

    A left join cannot broadcast its left side, however short. Narrowing the labels to the
    result's keys first can, and so spares a large label table its shuffle.
    """
    result = materialize(result)
    return result.join(labels.join(result, list(key), "semi"), list(key), "left")
