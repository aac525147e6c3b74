"""Flatten per-sample VEP JSON annotations (one nested document per site) into tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.functions.genotypes import count_occurrences, split_genotype, index_of
from raresift.functions.keys import strip_chr, variant_key
from raresift.functions.labels import rarity_label
from raresift.functions.text import finite_decimal, whole_number, split_fields
from raresift.settings import DEFAULT_SETTINGS

VARIANT_COLUMNS = (
    "sample_id",
    "index_x",
    "doc_id",
    "genotype",
    "alt_count",
    "most_severe_consequence",
    "rsid",
    "start_pos",
    "freq_allele",
    "rare",
)

_EFFECT_FIELDS_DDL = (
    "variant_allele: string, impact: string, consequence_terms: array<string>"
)

# Read numbers as strings so that one malformed value does not invalidate the whole document.
DOCUMENT_SCHEMA = f"""struct<
    input: string,
    most_severe_consequence: string,
    transcript_consequences:
        array<struct<transcript_id: string, gene_id: string, gene_symbol: string, {_EFFECT_FIELDS_DDL}>>,
    regulatory_feature_consequences: array<struct<regulatory_feature_id: string, {_EFFECT_FIELDS_DDL}>>,
    intergenic_consequences: array<struct<{_EFFECT_FIELDS_DDL}>>,
    colocated_variants:
        array<struct<id: string, start: string, frequencies: map<string, map<string, string>>>>
>"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# The first non-null consequence array takes precedence, even if none of its elements match.
_ELEMENTS_EXPR = """coalesce(
    transform(document.transcript_consequences, e -> struct(
        e.transcript_id AS element_id, 'genic' AS element_type, e.variant_allele AS csq_allele,
        e.impact, e.gene_id, e.gene_symbol, e.consequence_terms)),
    transform(document.regulatory_feature_consequences, e -> struct(
        e.regulatory_feature_id AS element_id, 'regulatory' AS element_type,
        e.variant_allele AS csq_allele, e.impact, null AS gene_id, null AS gene_symbol,
        e.consequence_terms)),
    transform(document.intergenic_consequences, e -> struct(
        'intergenic' AS element_id, 'intergenic' AS element_type, e.variant_allele AS csq_allele,
        e.impact, null AS gene_id, null AS gene_symbol, e.consequence_terms)))"""

# Field indexes in the VCF line stored in a document's ``input``.
_CHROM, _POS, _ALT, _CALL = 0, 1, 4, 9


def _parse_documents(documents: DataFrame) -> DataFrame:
    """Add the parsed ``document``, its input ``fields`` and any rejection reason as ``problem``."""
    # The parser ignores trailing text, so wrap the document with a sentinel field to detect it.
    wrapped = F.concat(F.lit('{"document":'), "doc", F.lit(',"ended":true}'))
    schema = f"document {DOCUMENT_SCHEMA}, ended boolean, broken string"
    # Unpack with a generator to block predicate pushdown, which would duplicate the JSON parsing.
    parsed = F.inline(F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)))
    # A schema mismatch also sets the corrupt record column, but only nulls the affected field.
    is_invalid = F.expr(
        "ended IS NULL OR broken IS NOT NULL AND try_parse_json(doc) IS NULL"
    )
    rejection_reason = (
        F.when(is_invalid, "invalid JSON")
        .when(F.get("fields", _CALL).isNull(), "fewer than ten input fields")
        .when(whole_number(F.get("fields", _POS)).isNull(), "invalid position")
    )
    return (
        documents.select("*", parsed)
        .withColumn("fields", split_fields(F.col("document.input")))
        .withColumn("problem", rejection_reason)
    )


def unreadable_documents(documents: DataFrame) -> DataFrame:
    """Return the documents that :func:`flatten_vep_variants` skips, with the rejection reason."""
    rejected = _parse_documents(documents).filter(F.col("problem").isNotNull())
    return rejected.select("doc_id", "sample_id", "problem", "doc")


def classify_rarity_map(frequencies: Column, threshold: float) -> Column:
    """Classify rarity from a population-to-frequency map. An all-zero map is rare, not unseen."""
    max_frequency = F.array_max(F.transform(F.map_values(frequencies), finite_decimal))
    return rarity_label(max_frequency.isNull(), max_frequency, threshold)


def flatten_vep_variants(
    documents: DataFrame, threshold: float = DEFAULT_SETTINGS.rare2
) -> DataFrame:
    """Return one row per sample and alternate allele, taken from the last document containing it.

    ``elements`` holds the transcripts or regions on which that allele has the document's most
    severe consequence. They stay nested in the variant row to avoid a later join.
    """
    alt = F.col("alt")
    alts = F.col("alts")
    genotype = F.col("genotype")
    per_allele = (
        _parse_documents(documents)
        .filter(F.col("problem").isNull())
        .withColumns(
            {
                "alts": F.split(F.get("fields", _ALT), ","),
                "genotype": F.substring_index(F.get("fields", _CALL), ":", 1),
                "known": F.get("document.colocated_variants", 0),
            }
        )
        .withColumn("alt", F.explode(F.array_distinct(alts)))
    )

    allele_indexes = split_genotype(genotype)
    alt_count = count_occurrences(
        allele_indexes, F.array_position(alts, alt).cast("string")
    )
    frequencies = F.col("known.frequencies")
    freq_allele = F.when(F.map_contains_key(frequencies, alt), alt).otherwise(
        F.try_element_at(F.map_keys(frequencies), F.lit(-1))
    )
    most_severe = F.col("document.most_severe_consequence")
    elements = F.filter(
        F.expr(_ELEMENTS_EXPR),
        lambda e: e["element_id"].isNotNull()
        & (e["csq_allele"] == alt)
        & F.array_contains(e["consequence_terms"], most_severe),
    )
    details = F.struct(
        "doc_id",
        "genotype",
        F.when(~F.array_contains(allele_indexes, "."), alt_count).alias("alt_count"),
        most_severe.alias("most_severe_consequence"),
        F.col("known.id").alias("rsid"),
        F.col("known.start").try_cast("long").alias("start_pos"),
        freq_allele.alias("freq_allele"),
        classify_rarity_map(
            F.try_element_at(frequencies, freq_allele), threshold
        ).alias("rare"),
        elements.alias("elements"),
    )
    key = variant_key(strip_chr(F.get("fields", _CHROM)), F.get("fields", _POS), alt)
    return (
        per_allele.select(
            "sample_id", key.alias("index_x"), "doc_id", details.alias("details")
        )
        .groupBy("sample_id", "index_x")
        .agg(F.max_by("details", "doc_id").alias("details"))
        .select("sample_id", "index_x", "details.*")
    )


def explode_most_severe_features(variants: DataFrame) -> DataFrame:
    """Explode each variant to one row per element, keeping the last of any duplicate IDs."""
    reversed_elements = F.reverse("elements")
    ids = reversed_elements["element_id"]
    deduplicated = F.transform(
        F.array_distinct(ids), lambda id_: F.get(reversed_elements, index_of(ids, id_))
    )
    return variants.select(
        *VARIANT_COLUMNS, F.inline(deduplicated), F.col("alt_count").alias("csq_count")
    ).drop("consequence_terms")
