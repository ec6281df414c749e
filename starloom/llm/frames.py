"""Helpers for passing input columns through an operator and freeing shuffle disk space between its steps."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, column
from starloom.settings import overridden


def pack_columns(df: DataFrame, /, **working_cols: ColumnOrName) -> DataFrame:
    """Pack all columns into a ``row`` struct and add ``working_cols`` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *[column(value).alias(name) for name, value in working_cols.items()],
    )


def unpack_columns(df: DataFrame, /, **result_cols: ColumnOrName) -> DataFrame:
    """Restore the columns packed by ``pack_columns`` and append ``result_cols``, replacing same-named columns."""
    field_names = df.schema["row"].dataType.names
    columns = {
        name.lower(): F.col("row").getField(name).alias(name) for name in field_names
    }
    columns |= {name: column(value).alias(name) for name, value in result_cols.items()}
    return df.select(*columns.values())


def unpack_with_text(
    df: DataFrame, text: Column, /, **result_cols: ColumnOrName
) -> DataFrame:
    """Apply ``unpack_columns`` with a new ``text``, recomputing ``n_chars`` if the input has that column."""
    length_cols = (
        {"n_chars": F.length(text).cast("long")}
        if "n_chars" in df.schema["row"].dataType.names
        else {}
    )
    return unpack_columns(df, text=text, **length_cols, **result_cols)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete the shuffle files of each action in the block as soon as that action finishes.

    Otherwise they remain until a later garbage collection, and the disk must hold the shuffle data for all of an
    operator's steps at once. Checkpoint anything that is needed after the block.
    """
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
