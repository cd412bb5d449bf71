"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components from here on are taken for errors, so that sums of products stay exact.
LARGEST = 1 << 20


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that is kept from all learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def scaled_vector(embedding: Column, scale: int) -> Column:
    """The integer vector ``floor(scale * x)``; null if any component is null, not finite or too large."""
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return F.when(usable, whole)
