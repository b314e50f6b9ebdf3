"""Near copies of texts by MinHash, with links confirmed on the full sets.

One hash of every shingle fills the whole signature: the range of hashes is cut into bins, and a
bin's value is the least hash in it. An empty bin takes the value of a full one, looked for in an
order of its own that all texts share, so two texts still agree in it as often as their sets are
alike. Groups of neighbouring bins form bands, and texts that agree in a band share its bucket.

In each bucket one text, picked by hash, is the centre, and only its pairs with the others are
compared, so pairs grow with texts even where thousands share a bucket. A text may link to others
but not to the centre. Buckets that still span several groups are therefore looked at again, and
only across groups.

Equal sets are one throughout. Null and wordless texts have no shingles and stay alone, as do rows
without an id. A text of fewer words than a shingle has is one shingle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.llm.bytehash import mix
from capsheet.llm.joining import joined_groups
from capsheet.llm.shingles import linked_pairs, set_profiles
from capsheet.llm.storage import stored

#: Sets of 80 % similarity share a band of 5 bins with a chance of 0.33, and none of 32 bands with one of 1 in 300,000.
BANDS, WIDTH = 32, 5
BINS = BANDS * WIDTH
# For each bin, the order in which it looks for a full one; it comes first itself.
_ORDER = np.argsort(np.random.default_rng(13).random((BINS, BINS)) - np.eye(BINS), axis=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The values of all bins for a set of at least one shingle, given in ascending order."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.searchsorted(bins, np.arange(BINS + 1))
    full = first[1:] > first[:-1]
    source = _ORDER[np.arange(BINS), full[_ORDER].argmax(1)]
    return shingles[first[source]]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The set's bucket in each band."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature(shingles).reshape(BANDS, WIDTH).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _stars(members: DataFrame) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of each bucket's centre with its other sets."""
    centres = members.groupBy("tile").agg(F.expr("min_by(node, xxhash64(node, tile)) AS centre"))
    return members.join(centres, "tile").where("node != centre").selectExpr("least(node, centre) AS a", "greatest(node, centre) AS b").distinct()


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """For every row its id, ``n_shingles`` and ``component``: the smallest id reachable over links of ``percent``
    similarity or more, its own included. Ids are integers and should be unique. Bands suit similarities from 80 percent."""
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("text"))
    profiles = stored(docs.select("doc", set_profiles(width, band_keys)("text").alias("p")).select("doc", "p.*"))
    usable = profiles.where("n > 0 AND doc IS NOT NULL")
    classes = stored(usable.groupBy("set", "n").agg(F.min("doc").alias("doc"), F.first("bits").alias("bits"), F.first("keys").alias("bands")))

    buckets = classes.selectExpr("set AS node", "explode(bands) AS tile")
    members = stored(buckets.join(buckets.groupBy("tile").count().where("count > 1").select("tile"), "tile"))
    pairs = stored(_stars(members))
    links = stored(linked_pairs(pairs, classes, docs, width, percent))
    groups = joined_groups(members, links, pairs, classes, docs, width, percent)

    of_set = classes.select("set", "doc").join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    named = of_set.join(of_set.groupBy("component").agg(F.min("doc").alias("name")), "component").select("set", "name")
    return profiles.join(named, "set", "left").selectExpr(f"doc AS `{doc_id}`", "n AS n_shingles", "IF(n > 0 AND doc IS NOT NULL, name, doc) AS component")


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies (four-word shingles, 80 % alike or more), of which the smallest id is kept."""
    groups = near_copies(spark.read.parquet(f"{root}/documents.parquet"), width=4)
    return groups.withColumnRenamed("component", "component_id").withColumn("kept", F.expr("doc_id = component_id"))
