"""Pack documents into padded batches of a fixed token budget.

Sequences of like length share a bucket and are padded to its bound. Dynamic
programming over the histogram of all lengths finds the bounds that need the
least padding. Within a bucket, sequences fill batches one after another.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadfacts.llm.storage import shuffle_partitions, stored

SEQUENCE_TOKENS = 2048
BATCH_TOKENS = 1 << 16
BUCKETS = 16


def bucket_bounds(counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Upper bounds, ascending, of at most ``buckets`` ranges of length with the least padding in sum.

    ``counts[n]`` is the number of sequences of length ``n``; the last bound is
    the greatest length that occurs. No sequences, no bounds.
    """
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    number = np.concatenate([[0], np.cumsum(counts[lengths])]).astype(float)
    tokens = np.concatenate([[0], np.cumsum(counts[lengths] * lengths)]).astype(float)
    # padding[i, j]: lengths i..j share a bucket with the bound lengths[j]
    padding = lengths * (number[None, 1:] - number[:-1, None]) - (tokens[None, 1:] - tokens[:-1, None])
    padding[np.tril_indices(len(lengths), -1)] = np.inf
    least, choice = padding[0], []
    for _ in range(1, min(buckets, len(lengths))):
        options = padding.copy()
        options[1:] += least[:-1, None]
        choice.append(options.argmin(axis=0))
        least = options.min(axis=0)
    end, bounds = len(lengths) - 1, []
    for begins in reversed([np.zeros(len(lengths), np.int64), *choice]):
        bounds.append(int(lengths[end]))
        end = int(begins[end]) - 1
        if end < 0:
            break
    return bounds[::-1]


def pack(
    lengths: DataFrame,
    id_column: str = "doc_id",
    tokens_column: str = "n_tokens",
    sequence_tokens: int = SEQUENCE_TOKENS,
    batch_tokens: int = BATCH_TOKENS,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Assign every document to batches: ``(id, first_token, n_tokens, padded_tokens, batch)``.

    Documents longer than ``sequence_tokens`` become several sequences, one row
    each. ``padded_tokens`` is the bound of the bucket; ``batch`` counts from 0
    within it, and a batch holds as many sequences as fit ``batch_tokens`` when
    padded, at least one. Null counts are zero; a document without tokens is one
    sequence of length 0. Repeated rows are packed as often; other columns are ignored.
    """
    tokens = F.coalesce(F.col(tokens_column), F.lit(0)).cast("long")
    last = F.greatest(F.ceil(tokens / sequence_tokens) - 1, F.lit(0))
    sequences = stored(
        lengths.select(F.col(id_column).alias("id"), tokens.alias("tokens"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
        .withColumn("first_token", F.col("i") * sequence_tokens)
        .select("id", "first_token", F.least(F.col("tokens") - F.col("first_token"), F.lit(sequence_tokens)).alias("n_tokens")),
        "sequences",
    )
    counts = np.zeros(sequence_tokens + 1)
    for row in sequences.groupBy("n_tokens").count().collect():  # one row per length at most
        counts[row["n_tokens"]] = row["count"]
    bounds = F.array(*[F.lit(b) for b in bucket_bounds(counts, buckets)]).cast("array<int>")
    # Each bucket is numbered in parts, so that a common length isn't sorted in one task.
    parts = 4 * shuffle_partitions(lengths.sparkSession)
    placed = sequences.withColumn(
        "padded_tokens", F.filter(bounds, lambda b: b >= F.col("n_tokens"))[0]
    ).withColumn("part", F.pmod(F.xxhash64("id", "first_token"), F.lit(parts)).cast("int"))
    sizes = placed.groupBy("padded_tokens", "part").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("padded_tokens").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("padded_tokens", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("padded_tokens", "part").orderBy("id", "first_token")) - 1
    fits = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_tokens", F.lit(1))), F.lit(1))
    return (
        placed.withColumn("within", within)
        .join(starts, ["padded_tokens", "part"])
        .select(
            F.col("id").alias(id_column),
            "first_token",
            "n_tokens",
            "padded_tokens",
            F.floor((F.col("start") + F.col("within")) / fits).alias("batch"),
        )
    )
