"""Detect and redact credentials using known patterns and randomness tests.

Every long token goes through the tests in :mod:`raresift.llm.randomness`. Tokens rejected as
non-random are dropped, and the rest are reported. The false discovery rate of those rejections is
controlled over the whole corpus, separately for each encoding and power-of-two length bucket,
because statistical power grows with length. If a token matches no alphabet, such as a path that
contains a key, its long subtokens that do match are tested instead.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raresift.llm import randomness
from raresift.llm.columns import (
    ROW_KEY,
    join_on_row_key,
    reserve_columns,
    span_gaps,
    let,
    merge_spans,
    null_to_empty,
    slice_text,
    with_row_key,
)
from raresift.workspace import materialize

# Regex for each kind of secret. The order breaks ties between spans with the same start.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{20,}",
}
MIN_ASSIGNED_CHARS = 6
FALSE_NEGATIVE_RATE = 0.01

# A key may contain either pair of separators, so a token with both is split with all three patterns.
_SUBTOKEN_PATTERNS = {
    "base62": r"[A-Za-z0-9]{20,}",
    "base64": r"[A-Za-z0-9+/]{20,}",
    "base64_url": r"[A-Za-z0-9_-]{20,}",
}


def secret_spans(docs: DataFrame, rate: float = FALSE_NEGATIVE_RATE) -> DataFrame:
    """Return one row per row key and span, with ``kind``, and ``start`` and ``end`` in code points.

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. Texts
    are read once and never shuffled, and no secret is written to shared storage.
    """
    kind, token = F.col("kind"), F.col("token")
    is_too_short = (kind == "assign") & (
        F.length(F.regexp_extract(token, PATTERNS["assign"], 2)) < MIN_ASSIGNED_CHARS
    )
    match_window = Window.partitionBy(*ROW_KEY, "kind").orderBy("place")
    subtoken_window = Window.partitionBy(*ROW_KEY, "kind", "place", "parting").orderBy(
        "part_no"
    )
    match_end = F.sum(F.when(F.col("part_no") == 0, F.col("advance"))).over(
        match_window
    )
    candidates = materialize(
        with_row_key(docs)
        .select(
            *ROW_KEY,
            F.posexplode(_find_matches(null_to_empty("text"))).alias("place", "m")
        )
        .select(*ROW_KEY, "place", "m.*")
        .select(
            "*", F.posexplode(_with_subtokens(kind, token)).alias("part_no", "part")
        )
        .withColumns({"parting": F.col("part.kind"), "step": F.col("part.advance")})
        .withColumn("match_length", F.length(token))
        .withColumn("token", F.col("part.token"))
        .withColumn(
            "encoding", F.when(kind == "random", randomness.infer_encoding(token))
        )
        .withColumn(
            "p",
            let(
                randomness.run_randomness_tests(token, F.col("encoding")),
                randomness.combined_p,
            ),
        )
        .withColumns({"length": F.length(token), "is_too_short": is_too_short})
        .drop("token", "part")
        .distinct()
        .withColumn(
            "end",
            match_end - F.col("match_length") + F.sum("step").over(subtoken_window),
        )
        .filter("NOT is_too_short")
        .selectExpr(*ROW_KEY, "kind", "end - length AS start", "end", "encoding", "p"),
        "secret-spans",
    )
    tested = candidates.filter("p IS NOT NULL").withColumn(
        "octave", F.expr("floor(log2(end - start))")
    )
    random_spans = randomness.drop_fdr_rejected(tested, ["encoding", "octave"], rate)
    span_columns = (*ROW_KEY, "kind", "start", "end")
    merged = merge_spans(random_spans, "runs").selectExpr(
        *ROW_KEY, "'random' AS kind", "inline(runs)"
    )
    return (
        candidates.filter(kind != "random")
        .select(*span_columns)
        .union(merged.select(*span_columns))
    )


def find_secrets(docs: DataFrame, rate: float = FALSE_NEGATIVE_RATE) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) structs sorted by start.

    Ties are broken by the order of :data:`PATTERNS`. Texts are scanned in full, and null or empty
    text has no spans. Null ids and duplicate rows are preserved, but duplicates count once for FDR
    control. Empty input gives empty output. An existing ``secrets`` column is replaced.
    """
    kind_rank = F.array_position(F.lit(list(PATTERNS)), F.col("kind")).alias("turn")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", kind_rank, "end", "kind"))
    )
    secrets_by_row = (
        secret_spans(docs, rate)
        .groupBy(*ROW_KEY)
        .agg(
            F.transform(sorted_spans, lambda span: span.dropFields("turn")).alias(
                "secrets"
            )
        )
    )
    return join_on_row_key(docs, secrets_by_row).withColumn(
        "secrets", F.coalesce("secrets", F.array())
    )


def redact_secrets(
    docs: DataFrame, replacement: str = "[REDACTED]", rate: float = FALSE_NEGATIVE_RATE
) -> DataFrame:
    """Merge the spans that :func:`find_secrets` detects and replace each with ``replacement``.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """
    text, spans = F.col("text"), F.col("_covered")
    redacted = F.array_join(
        slice_text(text, span_gaps(spans, F.length(text))), replacement
    )
    docs, restore = reserve_columns(docs, "_covered")
    docs_with_spans = join_on_row_key(
        docs, merge_spans(secret_spans(docs, rate), "_covered")
    )
    return restore(
        docs_with_spans.withColumn(
            "text", F.when(spans.isNull(), text).otherwise(redacted)
        )
    )


def _with_subtokens(kind: Column, token: Column) -> Column:
    """Return a match for the full token, followed by its subtokens if it mixes separators."""
    full_match = F.array(
        F.struct(
            kind.alias("kind"), token.alias("token"), F.length(token).alias("advance")
        )
    )
    is_mixed = (kind == "random") & token.rlike("[+/]") & token.rlike("[_-]")
    return F.when(
        is_mixed, F.concat(full_match, _find_matches(token, _SUBTOKEN_PATTERNS))
    ).otherwise(full_match)


def _find_matches(text: Column, patterns: Mapping[str, str] = PATTERNS) -> Column:
    """Return the matches of all patterns.

    ``advance`` is a match's end offset relative to the end of the previous match of the same kind.
    """

    def build_matches(kind: str, tokens: Column) -> Column:
        def to_struct(token: Column, gap: Column) -> Column:
            advance = (F.length(gap) + F.length(token)).alias("advance")
            return F.struct(F.lit(kind).alias("kind"), token.alias("token"), advance)

        gaps = F.slice(F.split(text, patterns[kind]), 1, F.size(tokens))
        matches = F.zip_with(tokens, gaps, to_struct)
        return F.when(F.size(tokens) > 0, matches).otherwise(F.array())

    return F.concat(
        *(
            let(
                F.regexp_extract_all(text, F.lit(pattern), 0),
                lambda tokens: build_matches(kind, tokens),
            )
            for kind, pattern in patterns.items()
        )
    )
