"""Removing superseded copies of warehouse tables.

Every load writes a new copy of its table, so repeated refreshes leave old ones behind.
Only copies that this ``Warehouse`` object wrote itself are removed; those of earlier
sessions are counted, and stay for their owner to remove.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.plans.warehouse import GOLD_RELATIONS, Warehouse
from lakestar.sources.schemas import SOURCE_TABLES

RELATIONS = [*((layer, t) for layer in ("bronze", "silver") for t in SOURCE_TABLES), *(("gold", r) for r in GOLD_RELATIONS)]


@dataclass
class Copy:
    """A complete copy of a relation, its folder as the file system names it, and when it was finished."""

    path: str
    finished: int
    size: int


class CopyStore:
    """The stored copies of a warehouse's relations, through the file system that holds them."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self._jvm = wh.spark.sparkContext._jvm
        root = self._path(wh.root)
        self._fs = root.getFileSystem(wh.spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def full_name(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def copies(self, layer: str, relation: str) -> list[Copy]:
        """The copies that can be read, newest first; half-written ones have no success mark."""
        place = f"gold/*/{relation}" if layer == "gold" else f"{layer}/{relation}/*"
        marks = self._fs.globStatus(self._path(f"{self.wh.root}/{place}/_SUCCESS")) or []
        found = [Copy(m.getPath().getParent().toString(), m.getModificationTime(), self._fs.getContentSummary(m.getPath().getParent()).getLength()) for m in marks]
        return sorted(found, key=lambda c: (c.finished, c.path), reverse=True)

    def remove(self, copy: Copy) -> None:
        self._fs.delete(self._path(copy.path), True)


def remove_superseded(wh: Warehouse, keep: int = 1) -> DataFrame:
    """Remove all but the ``keep`` newest copies of each relation, as far as ``wh`` wrote them.

    The copy that readers see stays even if it isn't among the newest, and so do those of a refresh that
    may still be resumed.  Returns a row per relation: copies before and after, its rows, and the bytes given back.
    """
    if keep < 1:
        raise ValueError("at least one copy must stay")
    store = CopyStore(wh)
    own = {store.full_name(path) for path in wh.written}
    pending = wh.unfinished_run()
    rows = []
    for layer, relation in RELATIONS:
        copies = store.copies(layer, relation)
        seen = store.full_name(location) if (location := wh.location(layer, relation)) else None
        old = [c for c in copies[keep:] if c.path in own and c.path != seen and not (pending and pending in c.path)]
        for copy in old:
            store.remove(copy)
        rows.append((layer, relation, len(copies), len(copies) - len(old), sum(c.size for c in old)))
    freed = wh.spark.createDataFrame(rows, "layer STRING, relation STRING, copies_before BIGINT, copies_after BIGINT, bytes_freed BIGINT")
    return freed.join(wh.relation_counts(), ["layer", "relation"]).select(
        "layer", "relation", "copies_before", "copies_after", F.col("rows"), "bytes_freed"
    )
