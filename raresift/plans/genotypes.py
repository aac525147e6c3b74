"""Jobs that process genotypes from VCF files."""

from pyspark.sql import DataFrame, SparkSession

from raresift.operators import genotypes
from raresift.sources.counts import write_frq_counts
from raresift.sources.outputs import Outputs
from raresift.sources.study import Source, Study


def load_vcf_genotypes(spark: SparkSession, source: Source) -> DataFrame:
    """Read single-sample and multi-sample VCF files into one typed row per site and sample."""
    call_columns = ("gt", "is_phased", "allele_indexes", "depth", "gl")
    calls = genotypes.explode_sample_genotypes(Study(spark, source).vcf_records())
    return calls.select("record_id", "sample_no", "origin", "sample_id", *call_columns)


def extract_allele_counts(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Count each roster sample's alleles at every site in its cohort's files.

    If ``out_dir`` is set, count files with variable-length rows are written to ``allele_counts``,
    partitioned by sample and chromosome.
    """
    study = Study(spark, source)
    counts = genotypes.count_sample_alleles(study.cohort_sites(), study.roster())
    if outputs := Outputs(study, out_dir):
        outputs.export(
            counts, "allele_counts", by=["sample_id", "chrom"], write=write_frq_counts
        )
    return counts


def sample_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute QC metrics for each case and control: call rate, depth, zygosity and singletons."""
    study = Study(spark, source)
    return genotypes.compute_sample_quality(study.cohort_sites(), study.roster())


def cohort_allele_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    """Count the reference, alternate, minor and consequence alleles at each cohort site."""
    return genotypes.compute_cohort_allele_freqs(Study(spark, source).cohort_sites())


def site_heterozygosity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of called samples that are heterozygous at each cohort site."""
    return genotypes.compute_site_heterozygosity(Study(spark, source).cohort_sites())


def biallelic_likelihoods(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sample's consequence dosage and genotype likelihood at biallelic sites."""
    return genotypes.compute_biallelic_likelihoods(Study(spark, source).cohort_sites())


def multiallelic_likelihoods(
    spark: SparkSession, source: Source, *, order: str = "vcf"
) -> DataFrame:
    """Return each sample's consequence dosages and genotype likelihood at multiallelic sites."""
    return genotypes.compute_multiallelic_likelihoods(
        Study(spark, source).cohort_sites(), order
    )


def em_allele_frequencies(
    spark: SparkSession, source: Source, *, steps: int = genotypes.EM_STEPS
) -> DataFrame:
    """Estimate allele frequencies by EM on genotype likelihoods to account for low-depth calls."""
    return genotypes.estimate_allele_frequencies(
        Study(spark, source).cohort_sites(), steps
    )
