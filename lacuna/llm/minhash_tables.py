"""Near copies among documents, found by tables of minhashes and then verified.

A minhash of a set is its smallest value under one hash function; two sets
agree in it with a chance equal to their Jaccard similarity. Sets that agree
in several minhashes at once share a row of a hash table, and are candidates.

A table's key is not made of minhashes of its own. There are two small
collections of half keys, each half key a few minhashes, and every pair of
halves, one from each collection, is the key of a table (tensoring). So 2 x 20
half keys of five minhashes give 400 tables of ten: 200 minhashes to compute
for each set, where separate tables would need 4,000.

Only halves that another set has too are combined, and most documents have
none. Candidates of a table are compared with the table's pivot, and with each
other only where that leaves them in different classes. Links are confirmed on
the full sets of shingles.

How many links are found: sets of similarity s miss each other with a chance
of about 2 * (1 - s^5)^20. That is 0.002 % for s = 0.85 and 0.07 % for 0.8, and
less for any closer pair; a class stays whole as long as any chain of links
does.

Defined cases: null text and text without words have an empty set, which
links with nothing; a text with fewer words than a shingle is one shingle;
repeated rows and equal texts are in one class; a null doc_id names a class
only if it has no other; an empty table gives an empty result; names of other
columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.anchors import Hasher
from lacuna.llm.batches import small
from lacuna.llm.jaccard_join import Similar, classes_by_lists, distinct_sets, keyed_texts, parity_mark, shingle_sets
from lacuna.llm.tables import written

#: Documents are near copies if they share four fifths of their runs of five words.
NEAR_COPIES = Similar(shingle=5, percent=80)


@dataclass(frozen=True)
class Collections:
    """Two collections of ``halves`` half keys, each of ``minhashes`` minhashes."""

    halves: int = 20
    minhashes: int = 5
    seed: int = 23

    def functions(self) -> np.ndarray:
        """An odd factor for each minhash; the product with it, modulo 2**64, orders the shingles."""
        n = 2 * self.halves * self.minhashes
        return np.random.default_rng(self.seed).integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def half_keys(shingles: np.ndarray, functions: np.ndarray, halves: int) -> np.ndarray:
    """The half keys of a set, those of the first collection first."""
    lowest = np.full(len(functions), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 2048):
        np.minimum(lowest, (shingles[k : k + 2048, None] * functions).min(axis=0), out=lowest)
    # Each half is a sum of products with other factors, so equal minhashes in different places differ.
    mixed = ((lowest ^ lowest >> np.uint64(29)) * functions[::-1]).reshape(2 * halves, -1).sum(axis=1, dtype=np.uint64)
    return (mixed ^ mixed >> np.uint64(32)).view(np.int64)


def sketched_sets(keyed: DataFrame, rules: Similar, spec: Collections) -> DataFrame:
    """Per text: ``size`` of its set, ``set`` (a hash of the whole set), its parity ``mark``, and its half keys ``one`` and ``other``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, functions = Hasher(), spec.functions()
        longs = pa.list_(pa.int64())
        for batch in small(batches):
            found = shingle_sets(batch.column("text").to_pylist(), rules.shingle, hasher)
            halves = [half_keys(s, functions, spec.halves) for s in found]
            sets = [int((s * (s >> np.uint64(17) | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)) for s in found]
            columns = [pa.array([len(s) for s in found], pa.int64()), pa.array(sets, pa.int64()), pa.array(map(parity_mark, found), longs)]
            columns += [pa.array([h[: spec.halves] for h in halves], longs), pa.array([h[spec.halves :] for h in halves], longs)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("doc_id"), *columns], names)

    names = ["key", "doc_id", "size", "set", "mark", "one", "other"]
    kind = "key bigint, doc_id bigint, size bigint, set bigint, mark array<bigint>, one array<bigint>, other array<bigint>"
    return keyed.select("key", "doc_id", "text").mapInArrow(sketch, kind)


def shared_halves(sets: DataFrame, collection: str) -> DataFrame:
    """Per ``set``, those half keys of a collection that another set has too, as a list of that name."""
    halves = sets.select("set", "size", F.explode(collection).alias("half"))
    often = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return halves.join(often, "half").groupBy("set", "size").agg(F.collect_list("half").alias(collection))


def shared_tables(sets: DataFrame) -> DataFrame:
    """The rows of all hash tables that several sets share: ``list`` (table and key), ``n``, and each ``set`` with its ``size``."""
    both = written(shared_halves(sets, "one").join(shared_halves(sets, "other"), ["set", "size"]))
    keys = both.select("set", "size", "other", F.explode("one").alias("first")).select(
        "set", "size", F.explode(F.transform("other", lambda second: F.xxhash64("first", second))).alias("list")
    )
    often = keys.groupBy("list").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Which shingles are shared is not known from minhashes.
    return keys.join(often, "list").withColumn("pos", F.lit(0).cast("long"))


def near_copies(docs: DataFrame, rules: Similar = NEAR_COPIES, spec: Collections = Collections()) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id``, the smallest doc_id of
    its class, and ``kept``, whether it is the one that stands for the class."""
    keyed = keyed_texts(docs)
    members = written(sketched_sets(keyed, rules, spec))
    sets = distinct_sets(members, "one", "other")
    found = classes_by_lists(keyed, members, sets, written(shared_tables(sets)), rules)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
