"""Exact row, null and distinct counts for every column of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.numbers import coalesce_zero
from lapsewatch.functions.rows import explode_records


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row of counts per column, using a single scan with map-side aggregation."""
    string_values = F.array(*(F.col(name).cast("string") for name in df.columns))
    unpivoted = df.select(F.posexplode(string_values).alias("place", "value"))
    value_counts = unpivoted.groupBy("place", "value").count()

    aggregates, records = [], []
    for index, name in enumerate(df.columns):
        is_this_column = F.col("place") == index
        is_null = F.col("value").isNull()
        metrics = {
            "n_rows": coalesce_zero(F.sum(F.when(is_this_column, F.col("count")))),
            "n_null": coalesce_zero(
                F.sum(F.when(is_this_column & is_null, F.col("count")))
            ),
            "n_distinct": F.count_if(is_this_column & ~is_null),
        }
        aggregates += [
            expr.alias(f"{metric}_{index}") for metric, expr in metrics.items()
        ]
        records.append(
            {
                "table_name": table_name,
                "column_name": name,
                "column_no": index + 1,
                **{metric: F.col(f"{metric}_{index}") for metric in metrics},
            }
        )
    return value_counts.agg(*aggregates).select(explode_records(records))
