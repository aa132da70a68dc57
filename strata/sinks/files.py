"""File sinks: Parquet layers and the JSON crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import settings


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_layer(
    df: DataFrame, root: str, layer: str, name: str, files: int | None = None, mode: str = "overwrite"
) -> str:
    """Write a layer's Parquet dataset, replacing it by default.

    ``files`` chooses the number of output files with a ``repartition`` (a
    shuffle that keeps the upstream work parallel, unlike ``coalesce``).
    Spark's commit protocol keeps half-written files out of readers' sight:
    a failed write leaves only ``_temporary`` output, which readers skip.
    """
    path = layer_path(root, layer, name)
    out = df.repartition(files) if files else df
    out.write.mode(mode).parquet(path)
    settings.refuse_unshared_folder(df.sparkSession, path)
    return path


def write_json_map(df: DataFrame, path: str, key: str = "CNPJ", value: str = "Nome_DePara", files: int | None = None) -> str:
    """Write ``{key: value}`` objects as UTF-8 JSON, one object per line.

    Non-ASCII text is written as is, not escaped. The result splits across
    tasks when read back with ``read_json_map(..., lines=True)``.
    """
    out = df.select(F.to_json(F.create_map(F.col(key), F.col(value))).alias("value"))
    if files:
        out = out.repartition(files)
    out.write.mode("overwrite").option("encoding", "UTF-8").text(path)
    settings.refuse_unshared_folder(df.sparkSession, path)
    return path
