"""Reshaping: labelled unpivot of wide flags, nesting evidence into arrays, flattening back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskcdc.operators.rows import spread_null_key


def labelled_unpivot(
    df: DataFrame,
    keep: list[Column],
    items: list[tuple[str, str, str | None]],
    label_col: str,
    code_col: str,
    value_col: str,
) -> DataFrame:
    """One output row per input row and item, NULL codes and values kept.

    ``items`` are ``(label, code column, value column or None)``; the value is cast to text.
    Written as ``inline(array(struct ...))`` so it stays inside whole-stage code generation
    and never drops NULLs (SQL ``UNPIVOT`` would, by default).
    """
    structs = [
        F.struct(
            F.lit(label).alias(label_col),
            F.col(code).cast("string").alias(code_col),
            (F.col(value).cast("string") if value else F.lit(None).cast("string")).alias(value_col),
        )
        for label, code, value in items
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def nest_by_refs(
    rows: DataFrame,
    history: DataFrame,
    lookups: list[tuple[str, str]],
    run_day_col: str,
    history_ref_col: str,
    history_day_col: str,
    element: list[Column],
    salt_from: list[Column],
) -> DataFrame:
    """Attach to each row of ``rows``, for every ``(ref column, output column)`` in ``lookups``,
    the text columns ``element`` of all history rows whose ref equals the row's ref and whose
    day is on or before the row's run day, packed for :func:`unpacked`.

    NULL refs and refs without history get NULL, never an empty list; each input row
    gives exactly one output row. The history is cut to the refs any lookup needs (semi-join) and
    grouped into one array per ref, whatever the number of run days that need it. Each
    lookup is one left join on the ref alone, which picks the elements up to the row's run day,
    so they are shuffled only as part of the rows that hold them. List the lookup that finds
    least first: its elements travel with the rows to the next one.

    Packed elements are JSON text, which takes far less room in shuffles than arrays of structs.
    """
    needed = None
    for ref_col, _ in lookups:
        part = rows.select(F.col(ref_col).alias("_ref"))
        needed = part if needed is None else needed.unionByName(part)
    needed = needed.where(F.col("_ref").isNotNull()).distinct()
    hist = history.select(
        F.col(history_ref_col).alias("_ref"),
        F.struct(F.to_json(F.array(*element)).alias("el"), F.col(history_day_col).alias("day")).alias("_el"),
    ).where(F.col("_ref").isNotNull())
    # One subplan shared by every lookup, so that Spark reuses the shuffle of the history.
    arrays = (
        hist.join(needed, "_ref", "left_semi")
        .groupBy(F.col("_ref").alias("_a_ref"))
        .agg(F.collect_list("_el").alias("_a_arr"))
    )
    # Arrays take far more room in memory than the files they come from, so they are never broadcast.
    arrays = arrays.hint("merge")
    out = rows
    for ref_col, out_col in lookups:
        # A NULL ref matches nothing; its key only spreads such rows over the partitions.
        spread = spread_null_key(F.col(ref_col), salt_from).cast("string")
        keyed = out.withColumn("_j_ref", F.coalesce(F.col(ref_col), spread))
        cond = (F.col("_j_ref") == F.col("_a_ref")) & F.col(ref_col).isNotNull()
        known = F.filter("_a_arr", lambda x: x["day"] <= F.col(run_day_col))
        found = F.array_join(F.transform(known, lambda x: x["el"]), ",")
        out = (
            keyed.join(arrays, cond, "left")
            .withColumn(out_col, F.when(found != "", F.concat(F.lit("["), found, F.lit("]"))))
            .drop("_j_ref", "_a_ref", "_a_arr")
        )
    return out


def unpacked(packed: str, element_type: T.StructType) -> Column:
    """The sorted array of structs that a column of :func:`nest_by_refs` stands for."""
    fields = element_type.fieldNames()
    rows = F.from_json(packed, "array<array<string>>")
    return F.sort_array(F.transform(rows, lambda x: F.struct(*[x[i].alias(name) for i, name in enumerate(fields)])))


def explode_arrays(df: DataFrame, keep: list[Column], sides: list[tuple[str, str]], fields: list[str]) -> DataFrame:
    """Flatten nested arrays of structs into rows: one per element, tagged with its side.

    ``sides`` are ``(side label, array column)``; NULL arrays give no rows. The element's fields
    are renamed positionally to ``fields``.
    """
    parts = []
    for label, arr in sides:
        el = df.select(*keep, F.lit(label).alias("side"), F.explode(F.col(arr)).alias("_el"))
        inner = el.schema["_el"].dataType.fieldNames()
        parts.append(
            el.select(
                *[c for c in el.columns if c != "_el"],
                *[F.col(f"_el.{src}").alias(dst) for src, dst in zip(inner, fields)],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
