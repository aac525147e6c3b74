"""Identity-by-descent (IBD) jobs: runs of homozygosity (ROH), inbreeding and relatedness."""

from pyspark.sql import DataFrame, SparkSession

from raresift.operators import relatives, segments
from raresift.operators.relatives import MIN_RELATIVE_CM
from raresift.plans.curation import curate_calls, study_calls
from raresift.settings import DEFAULT_SETTINGS, Settings
from raresift.sources.study import Source, Study

DEFAULT_CATEGORY = "EARLY ARREST"


def roh_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sample's total ROH length and clinical category."""
    study = Study(spark, source)
    return segments.compute_roh_totals(study.segments("hbd"), study.roster())


def classify_segments(spark: SparkSession, source: Source) -> DataFrame:
    """List each roster sample's ROH segments with their length, length class and category."""
    study = Study(spark, source)
    roh_segments = segments.join_sample_category(study.segments("hbd"), study.roster())
    return segments.classify_segments(roh_segments).select(
        "sample_id", "category", "chrom", "start_pos", "end_pos", "len_mb", "roh_class"
    )


def roh_by_class(
    spark: SparkSession, source: Source, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Compute ROH count and total length per sample and length class, for one category."""
    study = Study(spark, source)
    return segments.compute_roh_by_class(
        study.segments("hbd"), study.roster(), category
    )


def ibd_pairs(
    spark: SparkSession, source: Source, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """List the IBD segments where both samples belong to the given clinical category."""
    study = Study(spark, source)
    return segments.filter_ibd_pairs(study.segments("ibd"), study.roster(), category)


def inbreeding_coefficient(spark: SparkSession, source: Source) -> DataFrame:
    """Compute F_ROH, the fraction of each sample's autosomes in ROH longer than 1.5 Mb."""
    study = Study(spark, source)
    return segments.compute_inbreeding_coefficient(
        study.segments("hbd"), study.roster()
    )


def homozygous_calls_in_roh(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find recessive candidates: homozygous calls within an ROH segment of the same case."""
    roh_segments = Study(spark, source).segments("hbd")
    return segments.find_homozygous_calls_in_roh(
        study_calls(Study(spark, source), settings), roh_segments
    )


def ibd_shared_variants(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find curated variants that two cases likely inherited from a common ancestor."""
    ibd_segments = Study(spark, source).segments("ibd")
    return segments.find_ibd_shared_variants(
        curate_calls(spark, source, settings=settings), ibd_segments
    )


def ibd_families(
    spark: SparkSession, source: Source, *, min_cm: float = MIN_RELATIVE_CM
) -> DataFrame:
    """Group samples into families so relatives are not counted as independent observations."""
    return relatives.assign_families(Study(spark, source).segments("ibd"), min_cm)


def unrelated_samples(
    spark: SparkSession, source: Source, *, min_cm: float = MIN_RELATIVE_CM
) -> DataFrame:
    """Select a maximal set of mutually unrelated samples for unbiased rate estimates."""
    study = Study(spark, source)
    return relatives.select_unrelated_samples(
        study.segments("ibd"), study.roster(), min_cm
    )
