"""Membership flags for curated gene lists."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raresift.operators.joins import join_dimension
from raresift.settings import EXTENDED_GENE_LISTS


def get_gene_list_names(entries: DataFrame) -> list[str]:
    """Return the distinct list names in ``(ensid, gene_type)`` entries, standard lists first."""
    names = {row.gene_type for row in entries.select("gene_type").distinct().collect()}
    standard = [name for name in EXTENDED_GENE_LISTS if name in names]
    return standard + sorted(names.difference(standard))


def build_flag_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each list to a unique, sanitized column name that does not collide with ``reserved``."""
    used_names = {name.lower() for name in (*reserved, "ensid", "sum_genes")}
    columns = {}
    for name in names:
        column = re.sub(r"\W", "_", name) or "_"
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        columns[name] = column
    return columns


def build_lowercase_flag_names(names: Iterable[str]) -> dict[str, str]:
    """Map the fixed list names to the lowercase flag columns used in result tables."""
    return {name: name.lower() for name in names}


def build_gene_list_matrix(
    entries: DataFrame, flags: Mapping[str, str], counted: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per listed gene, with a 0/1 column for each list in ``flags``.

    ``sum_genes`` is the number of lists in ``counted`` (all by default) that contain the gene.
    """
    if counted is not None:
        entries = entries.filter(F.col("gene_type").isin(*counted))
    return (
        entries.filter(F.col("ensid").isNotNull())
        .groupBy("ensid")
        .agg(F.collect_set("gene_type").alias("_lists"))
        .select(
            "ensid",
            *(
                F.array_contains("_lists", name).cast("int").alias(flags[name])
                for name in flags
            ),
            F.size("_lists").alias("sum_genes"),
        )
    )


def join_gene_lists(df: DataFrame, matrix: DataFrame, gene: str = "gene") -> DataFrame:
    """Join the columns from :func:`build_gene_list_matrix`, filling with 0 for unlisted genes."""
    added_columns = [column for column in matrix.columns if column != "ensid"]
    joined = join_dimension(df, matrix.withColumnRenamed("ensid", gene), [gene])
    return joined.select(*df.columns, *added_columns).fillna(0, added_columns)
