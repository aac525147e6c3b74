"""SQL fragments shared by the jobs' DuckDB queries."""


def strip_chr_sql(expr: str) -> str:
    """Build SQL that strips one leading ``chr`` from ``expr``."""
    return f"regexp_replace({expr}, '^chr', '')"


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite decimal number, or returns null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(trim({expr}, ' ') AS DOUBLE))
        THEN try_cast(trim({expr}, ' ') AS DOUBLE) END"""


def dash_if_empty_sql(expr: str) -> str:
    """Build SQL that replaces a null or empty ``expr`` with ``-``."""
    return f"coalesce(nullif({expr}, ''), '-')"


def percent_rank_sql(by: str) -> str:
    """Build SQL for the percent rank of ``cadd_raw``, rounded half up to three decimal places."""
    numerator = f"(rank() OVER (PARTITION BY {by} ORDER BY cadd_raw) - 1)"
    denominator = f"(count(*) OVER (PARTITION BY {by}) - 1)"
    return f"coalesce((2000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0), 0) / 1000"
