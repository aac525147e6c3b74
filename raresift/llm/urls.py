"""Allow or block URLs by pattern, using a token index to avoid testing every rule on every URL.

Each rule is indexed by its rarest literal token, the one that occurs in the fewest corpus URLs.
URLs are joined to the index on their tokens, and only the candidate rules' regexes are evaluated.

Patterns use standard content blocker syntax and apply to a URL's host, path and query:

- A leading ``||`` matches the start of the host or of one of its subdomain labels.
- A trailing ``|`` matches the end.
- ``*`` matches anything, and ``^`` matches the end or a separator such as ``/``, ``?`` or ``:``.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raresift.llm.columns import reserve_columns, null_to_empty
from raresift.operators.joins import balanced_join, measured_join
from raresift.workspace import checkpoint, materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
_CATCH_ALL_TOKEN = ""
_SUBDOMAIN_PATTERN = r"\A(?:[^/?]*\.)?"
_SEPARATOR_PATTERN = r"(?:[^A-Za-z0-9_.%-]|\z)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, int]]) -> DataFrame:
    """Create a DataFrame of rules from ``(pattern, verdict, priority)`` tuples."""
    schema = pa.schema(
        {"pattern": pa.string(), "verdict": pa.string(), "priority": pa.int32()}
    )
    records = [dict(zip(schema.names, rule)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Add each rule's ``regex`` and the ``token`` used as its join key.

    A token qualifies only if the pattern delimits it on both sides, which guarantees that it is a
    whole token in every matching URL. Rules without one use a catch-all token shared by all URLs.
    """
    pattern = F.col("pattern")
    padded = F.concat(F.lit("*"), pattern, F.lit("*"))
    literals = F.array_append(
        F.regexp_extract_all(padded, F.lit(_WHOLE_TOKEN_PATTERN), 0), _CATCH_ALL_TOKEN
    )
    rule_cols = ("pattern", "verdict", "priority")
    candidates = checkpoint(
        rules.select("pattern", "verdict", F.zeroifnull("priority").alias("priority"))
        .filter((pattern != "") & F.col("verdict").isNotNull())
        .withColumn("token", F.explode(literals))
    )
    rule_tokens = candidates.select("token").distinct()
    frequencies = (
        measured_join(url_tokens, rule_tokens, ["token"], "semi")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    return (
        balanced_join(candidates, frequencies, ["token"], "left")
        .groupBy(*rule_cols)
        .agg(F.min_by("token", sort_key).alias("token"))
        .withColumn("regex", _as_regex(pattern))
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, and the ``pattern`` and ``verdict`` of its best match.

    Matching ``rules`` are ranked by highest priority, then longest pattern. Ties go to the verdict
    and pattern that sort last, so ``block`` takes precedence over ``allow``. If no rule matches,
    the pattern is null and the verdict is ``default``. Hosts are lowercased; matching is otherwise
    case-sensitive.

    A URL that is null or lacks ``://`` gets an empty host and path, and long URLs are matched in
    full. Rules without a pattern or verdict are ignored; a null priority is treated as 0.
    Duplicate URLs are evaluated once, and all rows are preserved. Empty inputs are supported.
    Existing columns with any of the four output names are overwritten.
    """
    host, path, query = (
        F.regexp_extract(null_to_empty("url"), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    pages, restore = reserve_columns(pages, "_address")
    parsed = (
        pages.drop("pattern", "verdict")
        .withColumns(
            {"host": F.translate(host, _UPPER_CASE, _UPPER_CASE.lower()), "path": path}
        )
        .withColumn("_address", F.concat("host", "path", query))
    )
    tokens = F.array_distinct(
        F.regexp_extract_all("_address", F.lit(_TOKEN_PATTERN), 0)
    )
    url_tokens = materialize(
        parsed.select("_address").distinct(), "addresses"
    ).withColumn("token", F.explode(F.array_append(tokens, _CATCH_ALL_TOKEN)))
    precedence = F.struct("priority", F.length("pattern"), "verdict", "pattern")
    best_matches = (
        measured_join(url_tokens, index_rules(rules, url_tokens), ["token"])
        .filter(F.regexp_like("_address", "regex"))
        .groupBy("_address")
        .agg(F.max(precedence).alias("winner"))
        .select("_address", "winner.pattern", "winner.verdict")
    )
    joined = balanced_join(parsed, best_matches, ["_address"], "left")
    return restore(joined.withColumn("verdict", F.coalesce("verdict", F.lit(default))))


def _as_regex(pattern: Column) -> Column:
    body = F.regexp_replace(pattern, r"\A\|\||\|\z", "")
    escaped = F.regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body_regex = F.replace(
        F.regexp_replace(escaped, r"\*+", ".*"), F.lit("^"), F.lit(_SEPARATOR_PATTERN)
    )
    return F.concat(
        F.lit("(?s)"),
        F.when(pattern.startswith("||"), _SUBDOMAIN_PATTERN).otherwise(""),
        body_regex,
        F.when(pattern.endswith("|"), r"\z").otherwise(""),
    )
