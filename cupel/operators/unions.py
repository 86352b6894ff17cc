"""Helpers for unioning and aligning DataFrames with different schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    NullType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cupel.functions.columns import named, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    if not dfs:
        raise ValueError("there is nothing to unite")
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def union_with_type_widening(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames like :func:`union_all`, resolving column type conflicts.

    Numbers widen to a common numeric type and dates to timestamps. Columns with any other
    conflict are cast to string.
    """
    dfs = list(dfs)
    type_families = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            if not isinstance(field.dataType, NullType):
                type_families[field.name].add(_type_family(field.dataType))
    string_casts = {
        name: named(name).cast("string")
        for name in type_families
        if len(type_families[name]) > 1
    }

    def cast_conflicting_columns(df: DataFrame) -> DataFrame:
        casts = {
            name: string_casts[name] for name in df.columns if name in string_casts
        }
        return df.withColumns(casts) if casts else df

    return union_all(map(cast_conflicting_columns, dfs))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.sql("SELECT 1 LIMIT 0").select(), schema)


def create_local_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from rows on the driver, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    source_types = {field.name: field.dataType for field in rows.schema}

    def conform_column(field: StructField) -> Column | str:
        if source_types.get(field.name) == field.dataType:
            return quoted(field.name)
        value = named(field.name) if field.name in source_types else lit(None)
        return value.cast(field.dataType.simpleString()).alias(field.name)

    return rows.select([conform_column(field) for field in schema])


def _type_family(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return "time"
    return data_type.typeName()
