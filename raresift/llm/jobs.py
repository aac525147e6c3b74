"""Jobs that run the text operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``pages``
(page_id, url) and ``conversations`` (conv_id, turn, role, text). Jobs return audit tables: counts,
verdicts and digests rather than texts, so that two runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raresift.llm import (
    chat,
    jaccard,
    mixing,
    packing,
    quality,
    repeats,
    secrets,
    toxicity,
    urls,
)
from raresift.llm.columns import null_to_empty
from raresift.llm.tokens import split_into_pieces

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PACKING = packing.PackingConfig(tokens=4096)
MIX = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, epochs=2)

_BYTES_PER_TOKEN = 3

# A site is a host (including its subdomains) plus a path prefix. The longest match wins.
SITE_VERDICTS = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Applied when no site matches: gambling, adult and advertising pages, logins, carts, executables.
BLOCKED_PATTERNS = (
    "^casino^",
    "^betting^",
    "^porn^",
    "^xxx^",
    "||ads.",
    "/ads/*/banner",
    "/wp-login.php^",
    "/checkout/cart^",
    "^sessionid=",
    ".exe|",
    ".apk|",
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category and whether it is kept."""
    docs = read_table(spark, corpus_dir, "documents")
    model = toxicity.learn_toxicity(docs, read_table(spark, corpus_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        "is_toxic",
        (~F.col("is_toxic")).alias("kept"),
        *(
            F.col("toxicity")[name].alias(f"p_{name}")
            for name in reversed(model.categories)
        ),
    )


def secret_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of known-pattern matches."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    pattern_matches = F.filter("secrets", lambda span: span["kind"] != "random")
    return secrets.find_secrets(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans("random").alias("n_random"),
    )


def quality_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's text statistics, quality probability and whether it is kept."""
    stat_names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.assess_quality(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(f"stats.{name}" for name in stat_names),
        "base_failed",
        "kept",
        "p_good",
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return split_into_pieces(
        docs,
        tokenizer_file,
        end_id=END_OF_DOCUMENT,
        max_tokens=PACKING.tokens,
        word_wise=True,
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack stored documents in one shuffle, returning each piece's ids, sequence and offset."""
    piece_bytes = _BYTES_PER_TOKEN * PACKING.tokens
    n_pieces = docs.selectExpr(
        f"sum(1 + zeroifnull(octet_length(text)) div {piece_bytes})"
    ).first()
    return packing.pack(
        token_pieces(docs, tokenizer_dir), PACKING, n_pieces=n_pieces[0] or 0
    )


def packing_plan(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of every document piece, with a checksum of its token ids."""
    pieces = token_pieces(read_table(spark, corpus_dir, "documents"), tokenizer_dir)
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), PACKING
    )


def conversation_report(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and the text included in loss."""
    conversations = chat.format_conversations(turns).select(
        "conv_id",
        chat.parse_turns(F.col("formatted")).alias("turns"),
        chat.text_under_mask(F.col("formatted"), F.col("loss_spans")).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def mixing_plan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return mixing.taken_per_document(read_table(spark, corpus_dir, "documents"), MIX)


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's verdict, with the matched site as ``rule`` and the matched ``pattern``."""
    site_rules = {f"||{site}": verdict for site, verdict in SITE_VERDICTS.items()}
    rules = [(pattern, verdict, 1) for pattern, verdict in site_rules.items()]
    rules += [(pattern, "block", 0) for pattern in BLOCKED_PATTERNS]
    site = F.when(F.col("pattern").isin(*site_rules), F.substr("pattern", F.lit(3)))
    verdicts = urls.filter_urls(
        read_table(spark, corpus_dir, "pages"), urls.rule_table(spark, rules)
    )
    return verdicts.select(
        "page_id", "host", "path", site.alias("rule"), "verdict", "pattern"
    )


def repeat_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how much duplicated text is removed per document, with a digest of the remainder."""
    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    return repeats.remove_repeats(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shingle count and the lowest id in its near-duplicate group."""
    return jaccard.jaccard_components(read_table(spark, corpus_dir, "documents"))
