"""Deterministic train/test split shared by the classifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, when

HOLDOUT_MODULUS = 4


def split_by_id(id_col: str, label_col: str) -> Column:
    """Assign ``unlabelled`` to null labels, else ``test`` to every fourth id, else ``train``."""
    return (
        when(isnull(label_col), "unlabelled")
        .when(col(id_col) % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
        .alias("split")
    )
