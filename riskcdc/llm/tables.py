"""Small helpers that the corpus jobs share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcdc.session import checkpoint_root, new_work_dir, scratch_dir

#: The white space that separates words and that text comparison ignores: blank and U+0009-D.
SPACES = " \t\n\x0b\x0c\r"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder and read from there.

    Cuts the lineage: what follows reads the stored rows, also after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`stored`, as a Parquet table: for many rows, as it is compressed and has statistics."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_written(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`written`, for a large table that is removed at the end of the block.

    What is derived from it must be stored by then.
    """
    with scratch_dir(df.sparkSession, name) as path:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def same(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Join condition: each pair of columns is equal, NULL being equal to NULL."""
    return reduce(Column.__and__, (left[a].eqNullSafe(right[b]) for a, b in pairs))


def keep_rows(docs: DataFrame, key: Column, kept: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id and ``key`` are in ``kept`` (columns ``id``, ``key``), once each.

    Rows with equal id and key are repeats of one document; one of them stays. All columns of
    ``docs`` are returned and no others.
    """
    name = free_name(docs, "key")
    keyed = docs.withColumn(name, key)
    found = keyed.join(kept, same(keyed, kept, [(id_col, "id"), (name, "key")]), "left_semi")
    return found.dropDuplicates([id_col, name]).select(*[F.col(f"`{c}`") for c in docs.columns])


def beside_small(df: DataFrame, small: DataFrame, pairs: list[tuple[str, str]], how: str = "inner", most_rows: int = 1_000_000) -> DataFrame:
    """Join ``df`` with a stored table of narrow rows that is usually small.

    The table is counted, and sent to every executor if it has no more than ``most_rows`` rows (some
    tens of MB). Beyond that a plain join follows, whose large partitions adaptive execution splits.
    """
    fits = small.limit(most_rows + 1).count() <= most_rows
    return df.join(F.broadcast(small) if fits else small, same(df, small, pairs), how)
