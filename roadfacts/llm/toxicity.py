"""Toxic documents by class-conditional Kneser-Ney models.

Each class, toxic and ordinary, has a model of its words with absolute
discounting. What the discount frees goes to a backoff over word beginnings,
whose counts are numbers of distinct words, as Kneser and Ney count; a rare word
thus gets its likelihood from the words that begin alike, and the share of each
word in its beginning is common to both classes. A document's measure is the
difference of its two log-likelihoods by number of words, to which words count
that clearly favour the toxic model and begin like a word of a toxic text.

Every distinct word of the labelled documents has counts of its own, in a stored
table that grows with the corpus. Only words that count are needed for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfacts.llm import words
from roadfacts.llm.calibration import DECISION, Scale, fitted_scale
from roadfacts.llm.labelling import chosen_labels, known_labels, labelled_texts
from roadfacts.llm.storage import stored

BEGINNING_BYTES = 7
DISCOUNT = 0.75
#: A word counts if it is likelier in toxic texts by this many nats.
CLEAR = 3.0
#: The scale is fitted on so many labelled documents at most, chosen by a hash of their ids.
SCALE_DOCUMENTS = 20_000
#: Measures are rounded to this for fitting the scale.
GRAIN = 1e-3
#: So many weights are sent to where the texts are, about 70 MB; with more, the words of the texts are joined to them.
BROADCAST_WEIGHTS = 4_000_000

WORD_COUNTS = "array<struct<word:bigint,beginning:bigint,n:bigint>>"


@dataclass
class ToxicityModel:
    """``weights`` has ``key, known, weight``: of a known word, or of all unknown words with one beginning."""

    weights: DataFrame
    scale: Scale


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of their beginnings, with the bounds of each text."""
    split = words.split(texts, words.NOT_ALPHANUMERIC)
    return split.hashes().view(np.int64), split.hashes(most=BEGINNING_BYTES).view(np.int64), split.bounds


def _by_slices(texts: pa.Array) -> Iterator[pa.Array]:
    for part in words.slices(pa.record_batch([texts], names=["text"]), "text"):
        yield part.column("text")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch, "text"):
            word, beginning, bounds = _hashes(part.column("text"))
            toxic = np.repeat(part.column("label").to_numpy(), np.diff(bounds))
            _, first, inverse = np.unique(word, return_index=True, return_inverse=True)
            ones = np.bincount(inverse, toxic, len(first)).astype(np.int64)
            both = np.bincount(inverse, minlength=len(first))
            columns = [word[first], beginning[first], both - ones, ones]
            yield pa.record_batch([pa.array(c) for c in columns], names=["word", "beginning", "ordinary", "toxic"])


def _word_counts(texts: pa.Array) -> pa.Array:
    """The distinct words of each text, with their beginnings and numbers."""
    found = []
    for part in _by_slices(texts):
        word, beginning, bounds = _hashes(part)
        text = np.repeat(np.arange(len(part)), np.diff(bounds))
        order = np.lexsort((word, text))
        word, beginning, text = word[order], beginning[order], text[order]
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        columns = [word[first], beginning[first], np.diff(np.append(first, len(word)))]
        rows = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["word", "beginning", "n"])
        offsets = np.searchsorted(text[first], np.arange(len(part) + 1)).astype(np.int32)
        found.append(pa.ListArray.from_arrays(pa.array(offsets), rows))
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("word", "beginning", "n")]))
    return pa.concat_arrays([pa.array([], kind), *found])


def _favour(ordinary: Column, toxic: Column, ordinary_begun: Column, toxic_begun: Column, totals: dict[str, int]) -> Column:
    """By how many nats a word is likelier in toxic texts, or 0 if that isn't clear.

    The first two are counts of the word, the others numbers of distinct words with its beginning.
    """
    base = (F.col("begun") + 0.5) / (totals["begun"] + 0.5 * (totals["beginnings"] + 1))

    def likelihood(count: Column, begun: Column, kind: str) -> Column:
        free = DISCOUNT * max(totals[f"{kind}_beginnings"], 1) * base
        share = (F.greatest(begun - DISCOUNT, F.lit(0.0)) + free) / max(totals[f"{kind}_begun"], 1)
        free = DISCOUNT * max(totals[f"{kind}_begun"], 1) * share / (F.col("begun") + 1)
        return (F.greatest(count - DISCOUNT, F.lit(0.0)) + free) / max(totals[kind], 1)

    nats = F.ln(likelihood(toxic, toxic_begun, "toxic") / likelihood(ordinary, ordinary_begun, "ordinary"))
    return F.when((nats > CLEAR) & (toxic_begun > 0), nats).otherwise(0.0)


def fit(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Fit both models on every labelled document. ``labels`` has the id column and ``label``, 1 for toxic.

    Only the scale of the scores comes from ``SCALE_DOCUMENTS`` of them, each
    measured as if its own words had not been counted. Null labels and labels
    without a document are passed over. With documents of one class only, every
    text gets that class.
    """
    known = known_labels(labels, id_column)
    texts = labelled_texts(documents, known, id_column, text_column).select("text", "label")
    counted = texts.mapInArrow(_count, "word long, beginning long, ordinary long, toxic long").groupBy("word")
    counts = stored(
        counted.agg(
            F.max("beginning").alias("beginning"), F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
        ),
        "words",
    )
    beginnings = stored(
        counts.groupBy("beginning").agg(
            F.count_if(F.col("ordinary") > 0).alias("ordinary_begun"),
            F.count_if(F.col("toxic") > 0).alias("toxic_begun"),
            F.count(F.lit(1)).alias("begun"),
        ),
        "beginnings",
    )
    totals = _totals(counts, beginnings)
    # No other words can count.
    vocabulary = counts.join(beginnings.where("toxic_begun > 0"), "beginning")
    weights = stored(_weights(vocabulary, totals), "weights")
    sample = labelled_texts(documents, chosen_labels(known, SCALE_DOCUMENTS), id_column, text_column)
    seen = (
        _measures_without_own_words(sample, vocabulary, totals)
        .groupBy(F.rint(F.col("measure") / GRAIN).alias("grains"), "label")
        .agg(F.count(F.lit(1)).alias("n"))
        .toPandas()
    )
    return ToxicityModel(weights, fitted_scale(seen["grains"] * GRAIN, seen["label"], seen["n"]))


def _totals(counts: DataFrame, beginnings: DataFrame) -> dict[str, int]:
    """Numbers of words, of distinct words and of beginnings, by class and in all."""
    found = counts.agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).first().asDict()
    found |= (
        beginnings.agg(
            *[F.sum(c).alias(c) for c in ("ordinary_begun", "toxic_begun", "begun")],
            F.count_if(F.col("ordinary_begun") > 0).alias("ordinary_beginnings"),
            F.count_if(F.col("toxic_begun") > 0).alias("toxic_beginnings"),
            F.count(F.lit(1)).alias("beginnings"),
        )
        .first()
        .asDict()
    )
    return {name: total or 0 for name, total in found.items()}


def _weights(vocabulary: DataFrame, totals: dict[str, int]) -> DataFrame:
    """``key, known, weight``; a known word that doesn't count is listed only if unknown ones with its beginning do."""
    begun = F.col("ordinary_begun"), F.col("toxic_begun")
    unknown = _favour(F.lit(0), F.lit(0), *begun, totals)
    known = _favour(F.col("ordinary"), F.col("toxic"), *begun, totals)
    weighed = vocabulary.select("word", "beginning", known.alias("weight"), unknown.alias("unknown"))
    listed = weighed.where("weight > 0 or unknown > 0")
    listed = listed.select(F.col("word").alias("key"), F.lit(True).alias("known"), "weight")
    others = weighed.where("unknown > 0").groupBy("beginning").agg(F.max("unknown"))
    return listed.union(others.select("beginning", F.lit(False), "max(unknown)"))


def _measures_without_own_words(sample: DataFrame, vocabulary: DataFrame, totals: dict[str, int]) -> DataFrame:
    """``label, measure`` of labelled texts. Of each word's counts, those from the text itself are taken off."""

    def others(kind: str, label: int) -> tuple[Column, Column]:
        own = F.when(F.col("label") == label, F.col("own.n")).otherwise(0)
        alone = (F.col("label") == label) & (F.col(kind) == F.col("own.n"))
        return F.col(kind) - own, F.col(f"{kind}_begun") - alone.cast("long")

    (ordinary, ordinary_begun), (toxic, toxic_begun) = others("ordinary", 0), others("toxic", 1)
    weight = _favour(ordinary, toxic, ordinary_begun, toxic_begun, totals)
    return (
        sample.select("id", "label", F.explode_outer(F.arrow_udf(_word_counts, WORD_COUNTS)("text")).alias("own"))
        .join(vocabulary, F.col("own.word") == F.col("word"), "left")
        .groupBy("id", "label")
        .agg(_mean(F.col("own.n"), weight).alias("measure"))
    )


def _mean(n: Column, weight: Column) -> Column:
    """The mean weight of a text's words; words without a weight count as 0."""
    return F.coalesce(F.sum(n * F.coalesce(weight, F.lit(0.0))) / F.sum(n), F.lit(0.0))


def score(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 from a score of 0.3 on, to every row.

    Whole texts are scored. Null and empty texts hold nothing toxic and get the lowest score.
    All columns are kept, but for any that already has one of the two names.
    """
    scale, text = model.scale, F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    scaled = F.arrow_udf(lambda measures: pa.array(scale(measures.to_numpy(zero_copy_only=False))), "double")
    if model.weights.limit(BROADCAST_WEIGHTS + 1).count() <= BROADCAST_WEIGHTS:
        scored = documents.withColumn("score", scaled(_measure_in_place(model.weights)(text)))
    else:
        others = documents.drop("score")
        rows = others.select(F.struct("*").alias("row"), F.sha2(text, 256).alias("digest"))
        measures = _joined_measures(others.select(text.alias("text")), model.weights)
        measure = F.coalesce("measure", F.lit(0.0))
        scored = rows.join(measures, "digest", "left").select("row.*", scaled(measure).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))


def _measure_in_place(weights: DataFrame):
    """A function that measures texts where they are, with all weights at hand."""
    tables = []
    for kind in ("known", "not known"):
        rows = weights.where(kind).select("key", "weight").toArrow()
        keys, nats = (rows.column(i).to_numpy() for i in range(2))
        order = np.argsort(keys)
        # A last entry of weight 0 answers for keys beyond all others.
        tables.append((np.append(keys[order], np.iinfo(np.int64).max), np.append(nats[order], 0.0)))
    shared = weights.sparkSession.sparkContext.broadcast(tables)

    def measure(texts: pa.Array) -> pa.Array:
        (known, of_word), (begun, of_beginning) = shared.value
        found = [np.zeros(0)]
        for part in _by_slices(texts):
            word, beginning, bounds = _hashes(part)
            at, unknown_at = np.searchsorted(known, word), np.searchsorted(begun, beginning)
            unknown = np.where(begun[unknown_at] == beginning, of_beginning[unknown_at], 0)
            size = np.diff(bounds)
            weight = np.where(known[at] == word, of_word[at], unknown)
            found.append(np.bincount(np.repeat(np.arange(len(part)), size), weight, len(part)) / np.maximum(size, 1))
        return pa.array(np.concatenate(found), pa.float64())

    return F.arrow_udf(measure, "double")


def _joined_measures(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """``digest, measure`` of each distinct text, for weights too many to be sent around."""
    known = weights.where("known").select(F.col("key").alias("word"), "weight")
    unknown = weights.where("not known").select(F.col("key").alias("beginning"), F.col("weight").alias("unknown"))
    own = F.explode(F.arrow_udf(_word_counts, WORD_COUNTS)("text"))
    return (
        texts.select(F.sha2("text", 256).alias("digest"), own.alias("own"))
        .select("digest", "own.*")
        .distinct()
        .join(known, "word", "left")
        .join(unknown, "beginning", "left")
        .groupBy("digest")
        .agg(_mean(F.col("n"), F.coalesce("weight", "unknown")).alias("measure"))
    )
