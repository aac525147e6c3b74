"""Read and write unquoted, tab-separated files with header rows."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raresift.operators.joins import measured_join
from raresift.sources.lines import Paths, load_files, read_lines, split_tabs
from raresift.sources.ordered_files import write_ordered_lines
from raresift.workspace import checkpoint

NULL_TEXT = "NA"


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def read_by_position(
    spark: SparkSession,
    paths: Paths,
    schema: str,
    name_glob: str = "*",
    **options: object,
) -> DataFrame:
    """Read files with a fixed column order. Extra fields are ignored; invalid values are null."""
    reader = (
        spark.read.format("csv").schema(schema).options(sep="\t", quote="", **options)
    )
    return load_files(spark, reader, paths, name_glob)


def read_tsv_tree(
    spark: SparkSession,
    paths: Paths,
    key_column: str,
    *,
    older_names: Mapping[str, str] | None = None,
    name_glob: str = "*",
    chromosomes: Sequence[str] | None = None,
) -> DataFrame:
    """Read TSV files as strings and union them by column name, adding each row's source ``file``.

    A header is a line in a file's first split that has ``key_column`` as a field. It may repeat
    anywhere, so concatenated files are supported. Column names are trimmed, then mapped through
    ``older_names`` or lowercased. Lines starting with ``#`` are not treated as data. Only the
    distinct headers are collected to the driver.
    """
    lines = read_lines(spark, paths, name_glob, chromosomes)
    line = F.col("line")
    has_key_column = line.rlike(rf"(?i)(?:^#?|\t) *{re.escape(key_column)} *(?:\t|\z)")
    first_splits = lines.filter(F.col("split_start") == 0)
    headers = checkpoint(
        first_splits.filter(F.lower(line).contains(key_column) & has_key_column)
        .select("file", line.alias("header"))
        .distinct()
    )
    distinct_headers = [
        row.header for row in headers.select("header").distinct().collect()
    ]
    data_lines = lines.filter(
        ~line.isin(distinct_headers) & ~line.startswith("#") & (line != "")
    )
    if not distinct_headers and not data_lines.isEmpty():
        raise ValueError(
            f"No header with the column {key_column} was found in {paths}."
        )

    def parse_lines(header: str, df: DataFrame) -> DataFrame:
        column_names = [
            _normalize_column_name(name, older_names or {})
            for name in header.split("\t")
        ]
        return split_tabs(df.select("file", "line"), column_names)

    if len(distinct_headers) <= 1:
        return parse_lines(
            distinct_headers[0] if distinct_headers else key_column, data_lines
        )
    if not headers.groupBy("file").count().filter("count > 1").isEmpty():
        raise ValueError(f"A file in {paths} has several different headers.")
    data_lines = measured_join(data_lines, headers, ["file"], "left")
    if not data_lines.filter(F.col("header").isNull()).isEmpty():
        raise ValueError(f"A file in {paths} has no header, and the others disagree.")
    return union_by_name(
        [
            parse_lines(h, data_lines.filter(F.col("header") == h))
            for h in sorted(distinct_headers)
        ]
    )


def _normalize_column_name(raw_name: str, older_names: Mapping[str, str]) -> str:
    name = raw_name.lstrip("#").strip()
    return older_names.get(name) or re.sub(r"\W", "_", name.lower())


def cast_columns(
    raw_df: DataFrame, column_types: Mapping[str, str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the given columns. ``NA`` and missing ``optional`` columns become null."""
    missing_columns = [name for name in column_types if name not in raw_df.columns]
    missing_required = [name for name in missing_columns if name not in optional]
    if missing_required and not raw_df.isEmpty():
        raise ValueError(f"The files lack the columns {', '.join(missing_required)}.")

    def cast_column(name: str, dtype: str) -> Column:
        value = (
            F.lit(None)
            if name in missing_columns
            else F.nullif(F.col(name), F.lit(NULL_TEXT))
        )
        # Tools that store counts as floating-point numbers write them as "2.0".
        return (
            (value.try_cast("double") if dtype == "int" else value)
            .try_cast(dtype)
            .alias(name)
        )

    return raw_df.select(
        *(cast_column(name, dtype) for name, dtype in column_types.items())
    )


def write_tsv(
    df: DataFrame,
    path: str,
    by: Sequence[str] = (),
    null: str = NULL_TEXT,
    *,
    gather: bool = True,
    gzipped: bool = False,
) -> None:
    """Write all columns as TSV with headers, partitioned into ``by_<column>=<value>`` directories.

    Values are not quoted, so embedded tabs and line breaks are replaced with spaces. Arrays are
    comma-separated. ``gather`` rebalances each partition into as few files as its size allows;
    this shuffle is unnecessary for evenly distributed rows read from a stored table.
    """
    partition_columns = {f"by_{name}": F.col(name) for name in by}
    field_exprs = (
        f"{_field_expr(name, dtype, null)} AS `{name}`" for name, dtype in df.dtypes
    )
    output_df = df.selectExpr(*field_exprs).withColumns(partition_columns)
    (
        (output_df.hint("rebalance", *partition_columns) if gather else output_df)
        .write.partitionBy(*partition_columns)
        .options(
            sep="\t",
            header=True,
            quote="",
            nullValue=null,
            emptyValue="",
            extension="tsv",
        )
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path, compression="gzip" if gzipped else None)
    )


def write_single_tsv(
    df: DataFrame,
    path: str,
    by: Sequence[str] = (),
    *,
    name: str,
    order: Sequence[Column] = (),
) -> None:
    """Like :func:`write_tsv`, but write one sorted file per partition, without ``by`` columns."""
    output_df = df.drop(*by)
    field_exprs = (
        f"coalesce(string({_field_expr(*column)}), '{NULL_TEXT}')"
        for column in output_df.dtypes
    )
    sort_keys = {f"_key_{index}": key for index, key in enumerate(order)}
    lines = df.withColumns(
        {**sort_keys, "line": F.concat_ws("\t", *map(F.expr, field_exprs))}
    )
    headers = df.groupBy(*by).agg(F.lit("\t".join(output_df.columns)).alias("header"))
    write_ordered_lines(lines, path, by, [*sort_keys, "line"], headers, name)


def _field_expr(name: str, dtype: str, null: str = NULL_TEXT) -> str:
    if dtype == "string":
        return rf"translate(`{name}`, '\t\n\r', '   ')"
    return (
        f"array_join(`{name}`, ',', '{null}')"
        if dtype.startswith("array")
        else f"`{name}`"
    )
