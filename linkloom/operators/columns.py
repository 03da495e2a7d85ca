"""Column name normalisation for arbitrary DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from linkloom.functions.headers import deduplicate_header_fields, rank_header_fields


def clean_column_names(df: DataFrame) -> DataFrame:
    """Normalise column names using the file loader's rules, keeping one column when names collide.

    Preserves column order and reads no data. Raises ``ValueError`` if a name is empty after normalisation.
    """
    header = df.sparkSession.range(1).select(
        rank_header_fields(lit(df.columns)).alias("header")
    )
    unique_fields = sorted(
        header.select(deduplicate_header_fields("header")).first()[0],
        key=lambda field: field.position,
    )
    for field in unique_fields:
        if not field.name:
            raise ValueError(f"nothing is left of the column name {field.raw_name!r}")
    positional_df = df.toDF(
        *(f"_{position}" for position in range(1, len(df.columns) + 1))
    )
    return positional_df.selectExpr(
        *(f"_{field.position} AS `{field.name}`" for field in unique_fields)
    )
