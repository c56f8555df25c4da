"""Draw documents that resemble a target text collection, by importance resampling.

The features of a text are its words, pairs and triples of words, each hashed to
a bucket. A bucket that the target fills more than the documents do has a gain;
a document's weight is the sum of the gains of its features. Drawing the highest
weights after adding Gumbel noise samples documents in proportion to their
weights, without replacement.

An untrained pre-tokeniser splits the lower-cased bytes into words with offsets.
Joined by single spaces, the words lie end to end, so that every feature is one
stretch between the start of a word and the end of the same or a later one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from roadfacts.llm.storage import shuffle_partitions, stored

BUCKETS = 10_000
FEATURE_WORDS = 3
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
SEED = 42
#: Longer texts are split piece by piece, which bounds the words held at once.
PIECE_BYTES = 1 << 20

#: Everything in ASCII but digits and small letters separates words.
_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def _pieces(text: str) -> Iterator[str]:
    """Cut a long text before a separator."""
    start = 0
    while start < len(text):
        cut = re.compile(_SEPARATOR).search(text, start + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def feature_buckets(text: str | None, splitter: Split) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of every feature, repeats included."""
    # One character per byte, so that offsets count bytes; the words keep their UTF-8 bytes.
    text = (text or "").encode().lower().decode("latin-1")
    n_words, before, found = 0, [], [np.zeros(0, np.uint16)]
    for piece in _pieces(text):
        split = splitter.pre_tokenize_str(piece)
        if not split:
            continue
        n_words += len(split)
        words = before + [word for word, _ in split]
        ends = list(accumulate([len(word) + 1 for word in before] + [end - start + 1 for _, (start, end) in split]))
        starts = [0, *ends[:-1]]
        joined = " ".join(words).encode("latin-1")
        for n in range(FEATURE_WORDS):
            # Features that end in words of the piece before were counted there.
            first = max(len(before) - n, 0)
            spans = zip(starts[first:], ends[first + n :])
            found.append((np.array([crc32(joined[a : b - 1]) for a, b in spans], np.uint32) % BUCKETS).astype(np.uint16))
        before = words[1 - FEATURE_WORDS :]
    return n_words, np.concatenate(found)


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    splitter = Split(Regex(f"{_SEPARATOR}+"), behavior="removed")
    for batch in batches:
        ids, texts = batch.columns
        for start in range(0, len(ids), 256):
            found = [feature_buckets(text.as_py(), splitter) for text in texts[start : start + 256]]
            columns = [
                ids[start : start + 256],
                pa.array([n for n, _ in found], pa.int64()),
                pa.array([buckets.tobytes() for _, buckets in found], pa.binary()),
            ]
            yield pa.record_batch(columns, names=["id", "n_words", "buckets"])


def featurised(texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(id, n_words, buckets)`` for every row; ``buckets`` packs two bytes a feature."""
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_featurise, f"id {id_type}, n_words long, buckets binary")


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for buckets in batch.column("buckets"):
            total += np.bincount(np.frombuffer(buckets.as_buffer(), np.uint16), minlength=BUCKETS)
    full = np.flatnonzero(total)
    yield pa.record_batch([pa.array(full), pa.array(total[full])], names=["bucket", "n"])


def histogram(features: DataFrame) -> np.ndarray:
    """How many features each bucket holds, over all rows; tasks add up before anything is shuffled."""
    tallied = features.select("buckets").mapInArrow(_tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in tallied.collect():  # one row per bucket at most
        out[bucket] = n
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much likelier it is in the target, rounded down."""
    all_documents, all_target = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
            for s, t in zip(documents.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def draw(
    documents: DataFrame, target: DataFrame, percent: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Weigh every document and draw ``percent`` hundredths of those with ``LEAST_WORDS`` words or more.

    Returns ``(id, n_words, n_features, weight, score, rank)``, one row per
    document; ``rank`` counts the drawn ones from the highest score down, ties to
    the smaller id, and is null for the others. Null and empty texts have no
    features and weigh 0. Rows that repeat an id are weighed and drawn one by
    one; rows without an id have no score and are never drawn. Without target
    texts every gain still follows from the documents' own counts. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    features = stored(featurised(documents, id_column, text_column), "features")
    wanted = target.select(F.lit(0).alias("id"), F.col(text_column).alias("text"))
    gain = spark.sparkContext.broadcast(gains(histogram(features), histogram(featurised(wanted, "id", "text"))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [np.frombuffer(b.as_buffer(), np.uint16) for b in batch.column("buckets")]
            sizes = pa.array([len(b) for b in buckets], pa.int64())
            weights = pa.array([int(gain.value[b].sum()) for b in buckets], pa.int64())
            yield pa.record_batch(
                [batch.column("id"), batch.column("n_words"), sizes, weights], names=["id", "n_words", "n_features", "weight"]
            )

    id_type = features.schema["id"].dataType.simpleString()
    weighed = features.mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / 2.0**32)))
    scored = weighed.withColumn("score", F.col("weight") + noise)
    return ranked(scored, percent).withColumnRenamed("id", id_column)


def ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Add ``rank``. Rows are sorted in ranges, and each range starts after the rows of those before it."""
    fit = F.coalesce((F.col("n_words") >= LEAST_WORDS) & F.col("id").isNotNull(), F.lit(False))
    order = [F.desc("fit"), F.desc("score"), F.col("id")]
    ranges = stored(
        scored.withColumn("fit", fit)
        .repartitionByRange(shuffle_partitions(scored.sparkSession), *order)
        .withColumn("range", F.spark_partition_id()),
        "ranges",
    )
    sizes = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.count_if("fit").alias("fit")).orderBy("range").collect()
    drawn = percent * sum(r["fit"] for r in sizes) // 100
    before = dict(zip([r["range"] for r in sizes], accumulate([0] + [r["n"] for r in sizes[:-1]])))
    starts = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else F.create_map().cast("map<int,int>")
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) + starts[F.col("range")]
    return ranges.withColumn("place", place).select(
        "id", "n_words", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).cast("long").alias("rank")
    )
