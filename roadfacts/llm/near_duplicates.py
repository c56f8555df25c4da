"""Near-duplicate documents by an inverted join over MinHash coordinates.

A document is the set of its distinct five-word shingles. Two documents are
linked when their sets have at least a wanted Jaccard similarity, 0.85 unless
told otherwise; a group is what links connect.

1. Documents with equal sets are one class; only its smallest id goes on.
2. Each class has a MinHash signature of 64 coordinates. Linked classes agree
   in a number of them that follows from the similarity, 40 for 0.85 (less than
   5 in a million miss it), so two that are linked share one of the 64 - 40 + 1
   coordinate-value pairs that are rarest in the corpus, whatever their order
   elsewhere. Only those are posted; frequent passages sit in the pairs that are
   skipped.
3. Every posting list proposes links to one hub, which are confirmed on full
   sets. Lists are then merged in blocks of bounded size: collisions of two
   documents are counted over the whole signature, and pairs that one hub
   already joins are skipped, as are pairs that a bitmap of the sets proves too
   far apart. What remains is confirmed on full sets too.
4. Connected components of the confirmed links give the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfacts.llm import words
from roadfacts.llm.storage import spread, stored
from roadfacts.operators.components import connected_components

SHINGLE_WORDS = 5
COORDINATES = 64
#: Of the pairs that are just similar enough, at most this share agrees in too few coordinates to be found.
MISSED = 5e-6
SIMILAR_PERCENT = 85
BITMAP_BITS = 2048
BLOCK_ROWS = 512
COPIED = 10_000

_U32 = np.uint32
_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 2**31, COORDINATES).astype(_U32) * _U32(2) + _U32(1)
_SHIFTS = _random.integers(0, 2**32, COORDINATES).astype(_U32)


def least_matches(similar_percent: int) -> int:
    """In how many coordinates two sets of this similarity agree, but for a share of ``MISSED``."""
    similar, fewer = similar_percent / 100, 0.0
    for matches in range(COORDINATES):
        fewer += math.comb(COORDINATES, matches) * similar**matches * (1 - similar) ** (COORDINATES - matches)
        if fewer > MISSED:
            return matches
    return COORDINATES


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    split = words.split(texts)
    hashes = split.hashes()
    shingles, bounds = words.ngrams(hashes, split.bounds, SHINGLE_WORDS)
    for i in range(len(texts)):
        if bounds[i + 1] > bounds[i]:
            yield np.unique(shingles[bounds[i] : bounds[i + 1]])
        else:
            few = hashes[split.bounds[i] : split.bounds[i + 1]]
            yield words.ngrams(few, np.array([0, len(few)]), len(few))[0] if len(few) else few


def _signature(shingles: np.ndarray) -> np.ndarray:
    h = (shingles >> np.uint64(32)).astype(_U32)[:, None]
    least = np.full(COORDINATES, 2**32 - 1, _U32)
    for i in range(0, len(h), 1024):
        np.minimum(least, (h[i : i + 1024] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def _bitmap(shingles: np.ndarray) -> bytes:
    bits = np.zeros(BITMAP_BITS, bool)
    bits[(shingles % np.uint64(BITMAP_BITS)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch, "text"):
            rows = []
            for s in shingle_sets(part.column("text")):
                total = int(s.sum(dtype=np.uint64)), int(words.mix(s).sum(dtype=np.uint64))
                digest = b"".join(x.to_bytes(8, "big") for x in (*total, len(s)))
                rows.append((len(s), digest, _signature(s).view(np.int32) if len(s) else None, _bitmap(s)))
            n, digest, signature, bitmap = zip(*rows, strict=True)
            yield pa.record_batch(
                [
                    part.column("id"),
                    pa.array(n, pa.int64()),
                    pa.array(digest, pa.binary()),
                    pa.array(signature, pa.list_(pa.int32())),
                    pa.array(bitmap, pa.binary()),
                ],
                names=["id", "n_shingles", "digest", "signature", "bitmap"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch, "text"):
            sets = pa.array([s.view(np.int64) for s in shingle_sets(part.column("text"))], pa.list_(pa.int64()))
            yield pa.record_batch([part.column("id"), sets], names=["id", "shingles"])


def near_duplicate_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", similar_percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Group near-duplicates: one row ``(id, n_shingles, component_id, kept)`` per document.

    Documents are linked from a similarity of ``similar_percent`` hundredths on.
    ``component_id`` is the smallest id of the group, ``kept`` marks its row.
    Ids must be integers and not repeat. Words are separated by ASCII white
    space and compared without the case of A-Z. A text of one to four words is
    one shingle; null, empty and blank texts have none and are each their own
    group. Other columns are ignored. An empty table gives an empty result.
    """
    matches = least_matches(similar_percent)
    if not matches or similar_percent > 100:
        raise ValueError(f"documents can't be linked by a similarity of {similar_percent} %")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    described = stored(
        texts.mapInArrow(
            _describe, "id long, n_shingles long, digest binary, signature array<int>, bitmap binary"
        ),
        "shingles",
    )
    members = stored(_classes(described), "classes")
    posts = stored(_rare_posts(described.join(members.where("id = class_id").select("id"), "id"), matches), "posts")
    hubs = posts.groupBy("key").agg(
        F.max(F.struct("shared", (-F.col("id")).alias("id"))).alias("hub"), F.count(F.lit(1)).alias("listed")
    )
    hubs = stored(hubs.where("listed > 1").select("key", "listed", (-F.col("hub.id")).alias("hub")), "hubs")
    listed = posts.select("id", "key").join(hubs, "key")
    sets = stored(
        spread(texts.join(listed.select("id").distinct(), "id", "left_semi"), "id").mapInArrow(
            _sets, "id long, shingles array<long>"
        ),
        "sets",
    )
    to_hubs = listed.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    stars = stored(_confirmed(to_hubs, sets, similar_percent), "links")
    collisions = _collisions(_unmerged(listed, stars), described, matches, similar_percent)
    rest = stored(_confirmed(collisions, sets, similar_percent), "links")
    components = connected_components(stars.union(rest))
    return (
        members.join(components, F.col("class_id") == F.col("node"), "left")
        .select("id", "n_shingles", F.coalesce("component", "class_id", "id").alias("component_id"))
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            "component_id",
            (F.col("id") == F.col("component_id")).alias("kept"),
        )
    )


def _classes(described: DataFrame) -> DataFrame:
    """``id, n_shingles, class_id`` for every document; without shingles there is no class.

    A text that makes up over ``1 / COPIED`` of all documents is looked up where its copies are. Less than ``COPIED``
    texts are so frequent, whatever the corpus holds, and no task gets all copies of one.
    """
    rows = described.select("id", "n_shingles", "digest")
    classes = rows.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes, "digests")
    frequent = F.col("copies") > (classes.agg(F.sum("copies")).first()[0] or 0) / COPIED
    copied = F.broadcast(classes.where(frequent).drop("copies"))
    return (
        rows.join(copied, "digest")
        .union(rows.join(copied, "digest", "left_anti").join(classes.where(~frequent).drop("copies"), "digest", "left"))
        .drop("digest")
    )


def _rare_posts(classes: DataFrame, matches: int) -> DataFrame:
    """Per class, its rarest coordinate-value pairs that another class has too, as ``id, key, shared``.

    A class with fewer than ``matches`` pairs in common with anyone has no link and is not posted.
    """
    pairs = classes.select("id", F.posexplode("signature").alias("place", "value")).select(
        "id", (F.shiftleft(F.col("place").cast("long"), 32) + F.col("value").cast("long") + F.lit(2**31)).alias("key")
    )
    frequent = pairs.groupBy("key").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    return (
        pairs.join(frequent, "key")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("df", "key"))).alias("found"))
        .withColumn("shared", F.size("found"))
        .where(F.col("shared") >= matches)
        .select(
            "id", "shared", F.explode(F.expr(f"slice(found, 1, shared - {matches} + 1)")).alias("post")
        )
        .select("id", "shared", F.col("post.key").alias("key"))
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, similar_percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).cast("long").alias("total"))
        .where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * similar_percent)
        .select("a", "b")
    )


def _unmerged(listed: DataFrame, stars: DataFrame) -> DataFrame:
    """The posting lists whose rows are not all joined by one hub yet, with the hub of each row as ``joined``."""
    joined = stars.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("joined"))
    rows = listed.join(joined, "id", "left").withColumn("joined", F.coalesce("joined", "id"))
    apart = rows.groupBy("key").agg(F.min("joined").alias("least"), F.max("joined").alias("most")).where("least < most")
    return stored(rows.join(apart.select("key"), "key", "left_semi"), "unmerged")


def _collisions(unmerged: DataFrame, described: DataFrame, matches: int, similar_percent: int) -> DataFrame:
    """Pairs within posting lists that agree in enough coordinates and are not yet joined by a hub.

    A list of more than ``BLOCK_ROWS`` rows is cut into parts, and each pair of
    parts is merged on its own, so that no task holds a whole list.
    """
    # A pair counts in the first list where it meets; lists that are left out can't be that one.
    posted = unmerged.groupBy("id").agg(
        F.bit_or(F.expr("shiftleft(1L, cast(shiftright(key, 32) as int))")).alias("posted"), F.min("joined").alias("joined")
    )
    about = described.select("id", "n_shingles", "signature", "bitmap").join(posted, "id")
    parts = F.ceil(F.col("listed") / BLOCK_ROWS).cast("int")
    rows = (
        unmerged.withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .select("key", "id", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("key", "id", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .join(about, "id")
    )
    return (
        spread(rows, "key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
        .mapInPandas(partial(_merge_lists, matches=matches, similar_percent=similar_percent), "a long, b long")
    )


def _merge_lists(frames: Iterator[pd.DataFrame], matches: int, similar_percent: int) -> Iterator[pd.DataFrame]:
    """Merge each run of rows with one ``(key, low, high)``; a run may span batches."""
    rest = None
    for frame in frames:
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        block = frame[["key", "low", "high"]].to_numpy()
        cuts = [0, *(np.flatnonzero((block[1:] != block[:-1]).any(axis=1)) + 1).tolist()]
        rest = frame.iloc[cuts[-1] :].reset_index(drop=True)
        if len(cuts) > 1:
            yield _pairs(frame.iloc[: cuts[-1]], cuts, matches, similar_percent)
    if rest is not None and len(rest):
        yield _pairs(rest, [0, len(rest)], matches, similar_percent)


def _pairs(frame: pd.DataFrame, cuts: list[int], matches: int, similar_percent: int) -> pd.DataFrame:
    ids, joined, sizes = (frame[c].to_numpy() for c in ("id", "joined", "n_shingles"))
    part, low, high = (frame[c].to_numpy() for c in ("part", "low", "high"))
    place = (frame["key"].to_numpy() >> 32).astype(np.int64)
    posted = frame["posted"].to_numpy().astype(np.uint64)
    signatures = np.stack(frame["signature"].to_list())
    bitmaps = np.frombuffer(b"".join(frame["bitmap"]), np.uint64).reshape(len(frame), -1)
    out = []
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        x, y = np.triu_indices(end - start, 1)
        x, y = x + start, y + start
        use = (joined[x] != joined[y]) & ((low[x] == high[x]) | (part[x] != part[y]))
        x, y = x[use], y[use]
        for i in range(0, len(x), 1 << 14):
            near = _agreeing(x[i : i + (1 << 14)], y[i : i + (1 << 14)], place[start], posted, signatures, matches)
            out.append(_close(*near, bitmaps, sizes, similar_percent))
    x, y = (np.concatenate([o[k] for o in out] or [np.zeros(0, np.int64)]) for k in (0, 1))
    return pd.DataFrame({"a": ids[x], "b": ids[y]})


def _agreeing(x, y, place, posted, signatures, matches) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs ``x[i], y[i]``, those that agree in enough coordinates and count in the list of coordinate ``place``."""
    equal = signatures[x] == signatures[y]
    use = equal.sum(axis=1) >= matches
    x, y, equal = x[use], y[use], equal[use]
    # A pair may meet in several lists; it counts in that of its first coordinate.
    both = posted[x] & posted[y]
    earlier = (both[:, None] >> np.arange(place, dtype=np.uint64)) & np.uint64(1)
    use = ~(equal[:, :place] & earlier.astype(bool)).any(axis=1)
    return x[use], y[use]


def _close(x, y, bitmaps, sizes, similar_percent) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs ``x[i], y[i]``, those whose bitmaps don't rule the similarity out."""
    # Bits that differ are no more than elements that differ.
    apart = np.bitwise_count(bitmaps[x] ^ bitmaps[y]).sum(axis=1, dtype=np.int64)
    use = apart * (100 + similar_percent) <= (100 - similar_percent) * (sizes[x] + sizes[y])
    return x[use], y[use]
