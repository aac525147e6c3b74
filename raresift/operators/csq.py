"""Parse Variant Effect Predictor (VEP) consequences from a VCF record's ``CSQ`` INFO field."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.functions.genotypes import index_of
from raresift.functions.text import MISSING, or_missing
from raresift.schemas import EFFECT_TEXT_COLUMNS

# The pipe-delimited fields of a CSQ entry, using VEP's names and order.
CSQ_FORMAT = """
    Allele Consequence IMPACT SYMBOL Gene Feature_type Feature BIOTYPE EXON INTRON HGVSc HGVSp
    cDNA_position CDS_position Protein_position Amino_acids Codons Existing_variation DISTANCE
    STRAND FLAGS VARIANT_CLASS SYMBOL_SOURCE HGNC_ID TSL APPRIS SIFT PolyPhen AFR_AF AMR_AF EAS_AF
    EUR_AF SAS_AF gnomAD_AF gnomAD_AFR_AF gnomAD_AMR_AF gnomAD_ASJ_AF gnomAD_EAS_AF gnomAD_FIN_AF
    gnomAD_NFE_AF gnomAD_OTH_AF gnomAD_SAS_AF CLIN_SIG SOMATIC PHENO PUBMED MOTIF_NAME MOTIF_POS
    HIGH_INF_POS MOTIF_SCORE_CHANGE CADD_PHRED CADD_RAW
"""
CSQ_FIELDS = tuple(CSQ_FORMAT.lower().split())

# The 35 effect table columns that can be populated from a VCF file.
VCF_EFFECT_COLUMNS = (
    *EFFECT_TEXT_COLUMNS,
    *(name for name in CSQ_FIELDS if name.endswith("_af")),
    "cadd_raw",
    "cadd_phred",
)


def csq_entries(info: Column) -> Column:
    """Split the first ``CSQ`` INFO field into its comma-separated entries; null if absent."""
    return F.split(
        F.get(F.regexp_extract_all(info, F.lit(r"(?<![^;])CSQ=([^;]*+)"), 1), 0), ","
    )


def entry_allele(entry: Column) -> Column:
    """Return a CSQ entry's allele in VEP notation."""
    return F.substring_index(entry, "|", 1)


def csq_field_indexes(fields: Column) -> Column:
    """Return the index of each of :data:`CSQ_FIELDS` in a file's ``fields``; null on null input."""
    standard = F.split(F.lit(" ".join(CSQ_FIELDS)), " ")
    return F.when(
        fields.isNotNull(), F.transform(standard, lambda name: index_of(fields, name))
    )


def reorder_csq_fields(info: Column, indexes: Column) -> Column:
    """Reorder each CSQ entry's fields by ``indexes``. If null, return ``info`` unchanged."""

    def reorder_entry(values: Column) -> Column:
        return F.array_join(
            F.transform(indexes, lambda index: F.get(values, index)), "|", ""
        )

    entries = F.transform(
        F.transform(csq_entries(info), lambda e: F.split(e, r"\|")), reorder_entry
    )
    other_items = F.filter(F.split(info, ";"), lambda item: ~item.startswith("CSQ="))
    rewritten = F.concat_ws(
        ";", other_items, F.concat(F.lit("CSQ="), F.array_join(entries, ","))
    )
    return F.when(indexes.isNotNull(), rewritten).otherwise(info)


def add_variant_labels(sites: DataFrame) -> DataFrame:
    """Add the effect table's ``uploaded_variation`` and ``location``."""
    return sites.withColumns(
        {
            "uploaded_variation": F.concat_ws(
                "_", "chrom", "pos", F.concat_ws("/", "ref", "alt")
            ),
            "location": F.concat_ws(":", "chrom", "pos"),
        }
    )


def _vep_alleles(ref: Column, alts: Column) -> Column:
    """Convert ALT alleles to VEP notation by trimming the shared anchor base at indel sites."""
    one = F.lit(1)
    is_anchored = F.forall(alts, lambda alt: F.left(alt, one) == F.left(ref, one))
    is_indel = F.exists(alts, lambda alt: F.length(alt) != F.length(ref))
    trimmed = F.transform(alts, lambda alt: or_missing(F.substr(alt, F.lit(2))))
    return F.when(is_anchored & is_indel, trimmed).otherwise(alts)


def explode_csq(sites: DataFrame, fields: Sequence[str] = CSQ_FIELDS) -> DataFrame:
    """Explode to one row per CSQ entry, with fields as strings and ``-`` for missing values.

    ``allele`` is the record's untrimmed ALT, so that indel join keys match the genotypes. At
    multiallelic sites, entries that match no ALT are dropped.
    """
    alts = F.col("alts")
    entries = (
        add_variant_labels(sites)
        .withColumn("alts", F.split("alt", ","))
        .withColumn("spellings", _vep_alleles(F.col("ref"), alts))
        .select("*", F.posexplode(csq_entries(F.col("info"))).alias("place", "entry"))
    )
    alt_index = index_of(F.col("spellings"), or_missing(entry_allele(F.col("entry"))))
    return (
        entries.withColumn(
            "allele", F.get(alts, F.when(F.size(alts) == 1, 0).otherwise(alt_index))
        )
        .filter((F.col("entry") != "") & F.col("allele").isNotNull())
        .withColumn("values", F.transform(F.split("entry", r"\|"), or_missing))
        .selectExpr(
            "record_id",
            "place + 1 AS entry_no",
            "origin AS cohort",
            "uploaded_variation",
            "location",
            "allele",
            *(
                f"coalesce(get(values, {index}), '{MISSING}') AS `{name}`"
                for index, name in enumerate(fields)
                if name != "allele"
            ),
        )
    )


def project_annotations(entries: DataFrame) -> DataFrame:
    """Project exploded CSQ entries onto the effect table schema."""
    return entries.select("record_id", "entry_no", "cohort", *VCF_EFFECT_COLUMNS)
