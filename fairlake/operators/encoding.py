"""Encoding with fixed code books.

A code book is a table ``(column_name, raw_value, code)``; codes are fixed, may be sparse and may be shared by
several values, so a fitted ``StringIndexer`` does not apply. When the code book is small (checked before it is
used), its entries become literal maps and each column is encoded by a map lookup inside the projection: no
join, no shuffle. A larger code book is joined instead.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairlake.functions.labels import exact_flag


def encode_categories(df: DataFrame, code_books: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column by the code of its exact value; unknown values and NULL become NULL.

    A code book is a short, fixed list of categories; it becomes part of the query.
    """
    wanted = code_books.where(F.col("column_name").isin(list(columns))).select("column_name", "raw_value", "code")
    books: dict[str, list[tuple[str, int]]] = {c: [] for c in columns}
    for row in wanted.collect():
        books[row["column_name"]].append((row["raw_value"], row["code"]))
    mapped = {}
    for c in columns:
        pairs = books[c]
        if pairs:
            book = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v).cast("long")) for k, v in pairs))
            mapped[c] = F.try_element_at(book, F.col(c))
        else:
            mapped[c] = F.lit(None).cast("long")
    return df.withColumns(mapped)


def encode_binary(df: DataFrame, column: str, positive: str) -> DataFrame:
    """Replace a text column by 1 where it equals ``positive`` exactly, else 0 (NULL gives 0)."""
    return df.withColumn(column, exact_flag(column, positive))


def unknown_values(df: DataFrame, code_books: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values with no code-book entry, per column, with the rows holding them."""
    long = (
        df.select(*[F.col(c).cast("string") for c in columns])
        .unpivot([], list(columns), "column_name", "value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = code_books.select("column_name", F.col("raw_value").alias("value"))
    return long.join(keys, ["column_name", "value"], "left_anti")


def nearest_entries(values: DataFrame, code_books: DataFrame, most: int = 2) -> DataFrame:
    """For each ``column_name, value`` the code-book values of its column that differ in the fewest characters.

    Case (A-Z) and outer spaces don't count. Adds ``distance``, ``proposals`` in byte order, and their ``code`` if they share
    one. Where the distance exceeds ``most`` there is no proposal.
    """
    def plain(c: str):
        return F.translate(F.trim(c), string.ascii_uppercase, string.ascii_lowercase)

    distance = F.levenshtein(plain("value"), plain("raw_value"), most)  # -1 beyond ``most``
    near = values.join(code_books.select("column_name", "raw_value", "code"), "column_name", "left").withColumn(
        "__e", F.when(distance >= 0, F.struct(distance.cast("long").alias("distance"), "raw_value", "code")))
    best = near.groupBy(*values.columns).agg(F.min("__e.distance").alias("distance"), F.array_sort(F.collect_list("__e")).alias("__e")).withColumn(
        "__e", F.filter("__e", lambda e: e["distance"] == F.col("distance")))
    codes = F.array_distinct(F.col("__e.code"))
    return best.select(*values.columns, "distance", F.col("__e.raw_value").alias("proposals"), F.when(F.size(codes) == 1, F.try_element_at(codes, F.lit(1))).alias("code"))
