"""Headerless tab-separated feature vectors.

Each line is ``id<TAB>v1<TAB>...<TAB>vd`` (or only the values).  Doubles are
written in Java's shortest round-trip decimal form, so reading a file back
gives bit-identical vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_vectors(df: DataFrame, id_col: str | None, vec_col: str, path: str) -> None:
    """Write vectors as headerless TSV text into a new folder ``path``."""
    values = F.array_join(F.transform(vec_col, lambda x: x.cast("string")), "\t")
    line = F.concat_ws("\t", F.col(id_col).cast("string"), values) if id_col else values
    df.select(line.alias("value")).write.text(path)


def read_vectors(spark: SparkSession, path: str, id_first: bool = False) -> DataFrame:
    """Read headerless TSV vectors; blank lines are skipped.

    With ``id_first`` the first field becomes ``id`` (bigint) and the rest
    ``features``; otherwise every field is a feature.
    """
    text = spark.read.text(path).filter(F.trim("value") != "")
    parts = F.split("value", "\t", -1)
    if id_first:
        feats = F.slice(parts, 2, F.size(parts) - 1)
        return text.select(parts[0].cast("bigint").alias("id"),
                           F.transform(feats, lambda x: x.cast("double")).alias("features"))
    return text.select(F.transform(parts, lambda x: x.cast("double")).alias("features"))
