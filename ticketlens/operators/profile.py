"""Single-pass table profiles: NULL counts and schema descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    missing_tokens: Sequence[str] = (),
    count_name: str = "row_cnt",
    suffix: str = "_null_count",
) -> DataFrame:
    """One row: the row count and, per column, how many values are missing.

    A value is missing when it is NULL or, for a string column, exactly equal
    to one of ``missing_tokens`` (case-sensitive, untrimmed). Computed as one
    global aggregate, so every count comes from the same single scan; an empty
    input gives zeros, not NULLs.
    """
    cols = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for c in cols:
        missing = F.col(c).isNull()
        if missing_tokens and isinstance(types[c], T.StringType):
            missing = missing | F.col(c).isin(list(missing_tokens))
        aggs.append(F.count_if(missing).alias(f"{c}{suffix}"))
    return df.agg(*aggs)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name and SQL type, with the table's row and column counts.

    The schema is metadata, so it is folded into the plan as literals; the only
    work is one count. The single counted row is exploded into one row per
    column, which keeps the plan free of joins.
    """
    fields = df.schema.fields
    per_column = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.explode(per_column).alias("c"), "row_count").select(
        F.col("c.ordinal").cast("int").alias("ordinal"),
        F.col("c.column_name").alias("column_name"),
        F.col("c.data_type").alias("data_type"),
        F.col("row_count"),
        F.lit(len(fields)).cast("int").alias("column_count"),
    )
