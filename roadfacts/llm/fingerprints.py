"""Document fingerprints that tell which paragraphs two versions differ in.

Paragraphs are lines here, cut further at the ends of sentences, so that texts
of one or few lines can be compared too.

A fingerprint is an invertible Bloom lookup table of paragraph digests. Each
digest goes into one cell of each of three tables; a cell keeps how many it got
and the exclusive or of the digests and of their checks. Subtracting two
fingerprints cancels the common paragraphs. Peeling then takes out, again and
again, the digests that stand alone in a cell. If digests remain, the texts are
sketched larger: their digests are dealt to as many tables as hold them well, and
a table that still fails is made anew with four times the cells.

All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadfacts.llm.storage import shuffle_partitions

#: A line break, or the blank after a sentence.
PARAGRAPH_END = r"\n|(?<=[.!?]) "
TABLES = 3
#: Cells in each of the three tables of a fingerprint.
CELLS = 8
#: So many digests share a lookup table when a fingerprint holds too many differences.
GROUP_DIGESTS = 6
PEELING_ROUNDS = 24

_CELL = T.StructType(
    [T.StructField("n", T.IntegerType()), T.StructField("digests", T.LongType()), T.StructField("checks", T.LongType())]
)


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct paragraphs that are not empty; null texts have none."""
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")
    return F.array_distinct(F.transform(paragraphs, lambda p: F.xxhash64(p)))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once: it is the element of an array that is mapped."""
    return F.transform(F.array(value), use)[0]


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(TABLES)).bitwiseAND(F.lit(0xFFFFFFFF))


def _places(digest: Column, cells: int) -> Column:
    """The cells of a digest, one in each table."""
    return F.array(*[F.pmod(F.xxhash64(digest, F.lit(t)), F.lit(cells)) + t * cells for t in range(TABLES)])


def _item(digest: Column, sign: Column, cells: int) -> Column:
    return F.struct(
        digest.alias("digest"), _check(digest).alias("check"), sign.alias("sign"), _places(digest, cells).alias("places")
    )


def _without(table: Column, items: Column) -> Column:
    """The table after each item is taken out; a sign of -1 puts it in."""

    def emptied(cell: Column, at: Column) -> Column:
        return F.aggregate(
            F.filter(items, lambda x: F.array_contains(x["places"], at.cast("long"))),
            cell,
            lambda c, x: F.struct(
                (c["n"] - x["sign"]).alias("n"),
                c["digests"].bitwiseXOR(x["digest"]).alias("digests"),
                c["checks"].bitwiseXOR(x["check"]).alias("checks"),
            ),
        )

    return F.transform(table, emptied)


def sketch(digests: Column, cells: int = CELLS) -> Column:
    """The lookup table of some digests: an array of ``(n, digests, checks)``."""
    empty = F.array_repeat(F.struct(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long")).cast(_CELL), TABLES * cells)
    return _bound(F.transform(digests, lambda d: _item(d, F.lit(-1), cells)), lambda items: _without(empty, items))


def packed(table: Column) -> Column:
    """A sketch as text, thirteen bytes a cell in base 64."""

    def digits(value: Column, n: int) -> Column:
        return F.lpad(F.right(F.hex(value), F.lit(n)), n, "0")

    cells = F.transform(table, lambda c: F.concat(digits(c["n"], 2), digits(c["digests"], 16), digits(c["checks"], 8)))
    return F.base64(F.unhex(F.array_join(cells, "")))


def _difference(a: Column, b: Column) -> Column:
    return F.zip_with(
        a,
        b,
        lambda x, y: F.struct(
            (x["n"] - y["n"]).alias("n"),
            x["digests"].bitwiseXOR(y["digests"]).alias("digests"),
            x["checks"].bitwiseXOR(y["checks"]).alias("checks"),
        ),
    )


def differing(a: Column, b: Column, cells: int = CELLS) -> Column:
    """The paragraph digests in which two sketches differ, by peeling; null if some can't be told."""
    none = F.array().cast("array<bigint>")
    start = F.struct(_difference(a, b).alias("table"), none.alias("found"), F.lit(True).alias("going"))

    def peel(state: Column) -> Column:
        alone = F.filter(state["table"], lambda c: (F.abs(c["n"]) == 1) & (_check(c["digests"]) == c["checks"]))
        items = F.array_distinct(F.transform(alone, lambda c: _item(c["digests"], c["n"], cells)))
        return _bound(
            items,
            lambda out: F.struct(
                _without(state["table"], out).alias("table"),
                F.concat(state["found"], F.transform(out, lambda x: x["digest"])).alias("found"),
                (F.size(out) > 0).alias("going"),
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PEELING_ROUNDS)),
        start,
        lambda state, _: F.when(state["going"], peel(state)).otherwise(state),
        lambda state: F.when(F.forall(state["table"], lambda c: (c["n"] == 0) & (c["digests"] == 0)), state["found"]),
    )


def _one_by_one(a: Column, b: Column) -> Column:
    return F.size(F.array_except(a, b)) + F.size(F.array_except(b, a))


def _apart(pair: Column) -> Column:
    """In how many digests the sides ``a`` and ``b`` of a small group differ."""
    sizes = (CELLS, 4 * CELLS)
    peeled = [F.array_size(differing(sketch(pair["a"], n), sketch(pair["b"], n), n)) for n in sizes]
    return F.coalesce(*peeled, _one_by_one(pair["a"], pair["b"]))


def _summed(a: Column, b: Column, groups: Column, number, use) -> Column:
    """The sum of ``use`` over groups of the digests of both sides, dealt out by ``number(digest)``."""

    def group(i: Column) -> Column:
        a_part, b_part = (F.filter(side, lambda d: F.pmod(number(d), groups) == i) for side in (a, b))
        return _bound(F.struct(a_part.alias("a"), b_part.alias("b")), use)

    return F.aggregate(F.transform(F.sequence(F.lit(0), groups - 1), group), F.lit(0), lambda x, y: x + y)


def likeness(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Shared paragraphs of two texts over all their paragraphs, from 0 to 1.

    ``a`` and ``b`` are the digests, from which larger sketches are made when
    the given ones hold too many differences. Two texts without paragraphs are alike.
    """
    total = F.size(a) + F.size(b)
    # Dealt out in two steps, each digest is looked at as often as twice the root of the number of groups.
    steps = F.greatest(F.ceil(F.sqrt(total / GROUP_DIGESTS)), F.lit(1))
    larger = _summed(
        a, b, steps, lambda d: d, lambda pair: _summed(pair["a"], pair["b"], steps, lambda d: F.shiftright(d, 32), _apart)
    )
    apart = F.coalesce(F.array_size(differing(sketch_a, sketch_b)), larger)
    return F.when(total == 0, 1.0).otherwise(_bound(apart, lambda d: (total - d).cast("double") / (total + d)))


def id_range(rows: DataFrame, id_column: str, ranges: int) -> Column:
    """The number of the range of ids that a row falls in; ranges ascend and hold about as many rows each."""
    shares = [i / ranges for i in range(1, ranges)]
    bounds = rows.agg(F.percentile_approx(id_column, shares, 4 * ranges)).first()[0] or []
    bounds = F.split(F.lit(",".join(map(str, sorted(set(bounds))))), ",").cast("array<bigint>") if bounds else F.array().cast("array<bigint>")
    # A binary search for the number of bounds below the id; beyond the last bound there is null.
    strides = F.array(*[F.lit(1 << i) for i in reversed(range(ranges.bit_length()))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda at, stride: F.when(F.get(bounds, at + stride - 1) < F.col(id_column), at + stride).otherwise(at),
    )


def with_next(rows: DataFrame, id_column: str, value_column: str, next_column: str) -> DataFrame:
    """Add the value of the row with the next smaller id; the smallest id gets that of the largest.

    Ids must be integers and not repeat. Rows are dealt out by ranges of ids
    with about as many rows each, so that neighbours meet; each range also gets
    a copy of the row that follows it.
    """
    part = id_range(rows, id_column, 4 * shuffle_partitions(rows.sparkSession))
    # At most one row for each range: this table stays small whatever the corpus holds.
    firsts = rows.groupBy(part.alias("part")).agg(F.max(id_column).alias("first"))
    order = Window.orderBy(F.col("part").desc())
    follows = firsts.select(
        "part", F.coalesce(F.lead("first").over(order), F.first("first").over(order)).alias(id_column)
    )
    copies = rows.join(F.broadcast(follows), id_column).select(*rows.columns, "part", F.lit(True).alias("copy"))
    within = Window.partitionBy("part").orderBy("copy", F.col(id_column).desc())
    return (
        rows.withColumns({"part": part, "copy": F.lit(False)})
        .unionByName(copies)
        .withColumn(next_column, F.lead(value_column).over(within))
        .where("not copy")
        .drop("part", "copy")
    )


def compare_with_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form, whose second half comes from the next document.

    Of ``n_chars`` code points, the last ``floor(n_chars / 2)`` give way to as
    many from the start of the next document by descending id, or to all it has.
    Returns ``(id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next)``, one row per document. Null texts count as empty.
    Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = (
        with_next(texts, "id", "text", "next")
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn(
            "edited",
            F.concat(
                F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next", F.lit(1), half)
            ),
        )
        .select(
            "id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            *[paragraph_digests(F.col(c)).alias(c) for c in ("text", "edited", "next")],
        )
        .withColumns({f"{c}_sketch": sketch(F.col(c)) for c in ("text", "edited", "next")})
    )
    return rows.select(
        F.col("id").alias(id_column),
        "n_chars",
        "edited_sha256",
        packed(F.col("text_sketch")).alias("fingerprint"),
        packed(F.col("edited_sketch")).alias("edited_fingerprint"),
        *[
            likeness(F.col("text"), F.col(c), F.col("text_sketch"), F.col(f"{c}_sketch")).alias(f"near_{c}")
            for c in ("edited", "next")
        ],
    )
