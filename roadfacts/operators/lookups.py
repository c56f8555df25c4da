"""Code lists and the decode joins that turn codes into labels.

A code list is a small ``(Type_Code, Type)`` table. Decoding is a left join, so
a fact row whose code is unknown keeps one row with a NULL label, and a code
listed twice yields one row per listed label. Code lists are broadcast only
after their size has been checked; a list over the bound is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfacts.functions.columns import ColumnOrName, code_number, col

# Largest lookup (in rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of a small lookup; above the
    bound the table is left to the planner, which joins it by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


class CodeLists:
    """The code-list table, size-checked once so every list from it can be broadcast.

    Lists that come from a table of at most ``max_rows`` rows are broadcast
    without checking each one again; a larger table is joined by shuffle.
    """

    def __init__(self, table: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT):
        self.table = table
        self.small = table.limit(max_rows + 1).count() <= max_rows

    def get(self, file_name: str) -> DataFrame:
        return _one_list(self.table, file_name)


def _one_list(code_lists: DataFrame, file_name: str) -> DataFrame:
    return code_lists.where(F.col("file_name") == F.lit(file_name)).select(
        F.col("Type_Code").cast("smallint").alias("Type_Code"), F.col("Type")
    )


def code_list(code_lists: DataFrame | CodeLists, file_name: str) -> DataFrame:
    """Rows of one code-list file as ``(Type_Code, Type)``, exactly as given."""
    if isinstance(code_lists, CodeLists):
        return code_lists.get(file_name)
    return _one_list(code_lists, file_name)


def decode(
    facts: DataFrame,
    code: ColumnOrName,
    codes: DataFrame,
    label: str,
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join a code list to ``facts`` on ``code`` and add its label as ``label``.

    ``code`` may be a column name or an expression over ``facts`` (for example a
    text code read as a number). List rows with a NULL code never match.
    ``broadcast`` is True for a list whose size is already checked, False to
    leave the join to the planner, and None to check the list's size here.
    """
    alias = f"__code_{label}"
    lookup = codes.select(F.col("Type_Code").alias(alias), F.col("Type").alias(label)).where(
        F.col(alias).isNotNull()
    )
    if broadcast is None:
        lookup = bounded_broadcast(lookup)
    elif broadcast:
        lookup = F.broadcast(lookup)
    key = f"__key_{label}"
    keyed = facts.withColumn(key, col(code))
    return keyed.join(lookup, keyed[key] == lookup[alias], "left").drop(key, alias)


def decode_text_code(
    facts: DataFrame, code: ColumnOrName, codes: DataFrame, label: str, broadcast: bool | None = None
) -> DataFrame:
    """Decode a text code against a numeric list: ``' 3'`` and ``'03'`` match 3."""
    return decode(facts, code_number(code, "smallint"), codes, label, broadcast)


def decode_with(
    facts: DataFrame,
    code: ColumnOrName,
    lists: DataFrame | CodeLists,
    file_name: str,
    label: str,
    text_code: bool = False,
) -> DataFrame:
    """Decode ``code`` with the list ``file_name`` of a code-list table."""
    broadcast = lists.small if isinstance(lists, CodeLists) else None
    codes = code_list(lists, file_name)
    if text_code:
        return decode_text_code(facts, code, codes, label, broadcast)
    return decode(facts, code, codes, label, broadcast)


def headerless_code_list(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``code,label`` text lines of a code list that has no header row.

    Labels may be quoted (and hold commas). Records with an empty or
    non-integer code are skipped and exact repeats collapse. The result is
    validated by :func:`require_single_labels` before use.
    """
    parsed = lines.select(
        F.from_csv(F.col(line), "code STRING, label STRING", {"escape": '"'}).alias("r")
    )
    return (
        parsed.select(
            F.when(F.col("r.code").rlike(r"^-?[0-9]+$"), F.col("r.code").try_cast("smallint")).alias(
                "Type_Code"
            ),
            F.col("r.label").alias("Type"),
        )
        .where(F.col("Type_Code").isNotNull())
        .dropDuplicates(["Type_Code", "Type"])
    )


class ConflictingLabels(ValueError):
    """A code list gives one code two different labels."""


def require_single_labels(codes: DataFrame) -> DataFrame:
    """Fail when a code carries two or more distinct labels; return the list.

    The check aggregates on the cluster and brings back at most a few
    offending codes for the error message.
    """
    conflicts = (
        codes.groupBy("Type_Code")
        .agg(F.count_distinct(F.coalesce(F.col("Type"), F.lit("\u0000"))).alias("labels"))
        .where(F.col("labels") > 1)
    )
    sample = conflicts.limit(5).collect()
    if sample:
        found = ", ".join(str(r["Type_Code"]) for r in sample)
        raise ConflictingLabels(f"codes with conflicting labels: {found}")
    return codes
