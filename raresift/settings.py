"""Analysis thresholds, and profiles for each version of the analysis."""

from dataclasses import dataclass

CASE = "case"
CONTROL = "control"
COHORTS = (CASE, CONTROL)

# Curated gene lists: embryo development, developmental disorders, lethal, essential and
# miscarriage genes. The extended set adds DNA damage response and the study's candidate genes.
CORE_GENE_LISTS = ("EmbryoDev", "DDD", "Lethal", "Essential", "Misc")
CANDIDATE_LIST = "Candidate"
EXTENDED_GENE_LISTS = (*CORE_GENE_LISTS, "DDR", CANDIDATE_LIST)


@dataclass(frozen=True)
class Settings:
    """Thresholds for rarity, deleteriousness and control background rates.

    Attributes:
        rare1: Maximum population frequency labeled as rare in ``rare1``.
        rare2: Maximum population frequency labeled as rare in ``rare2``, which the filter uses.
        feature_type: The only feature type that is prioritized.
        not_rare: Rarity label excluded by the filter.
        drop_impacts: Impacts excluded by the filter.
        pli: Minimum loss-of-function intolerance (pLI) for a constrained transcript.
        cadd: Minimum CADD percentile, from 0 to 1, for a deleterious variant.
        lists: Minimum number of gene lists for a gene to qualify on list membership alone.
        min_alt_count: Minimum alternate allele count for a carrier; 2 selects homozygotes.
        draw_size: Number of controls sampled per iteration.
        iterations: Number of resampling iterations.
        seed: Random seed for reproducible sampling.
        discard_mean: Background rate above which a gene is added to the discard list.
        max_mean: Maximum background rate for a gene to pass curation.
        max_variants: Maximum number of distinct variants for a gene to pass curation.
    """

    rare1: float = 0.01
    rare2: float = 0.05
    feature_type: str = "Transcript"
    not_rare: str = "false"
    drop_impacts: tuple[str, ...] = ("MODIFIER",)
    pli: float = 0.7
    cadd: float = 0.5
    lists: int = 2
    min_alt_count: int = 1
    draw_size: int = 10
    iterations: int = 100
    seed: int = 42
    discard_mean: float = 0.5
    max_mean: float = 0.05
    max_variants: int = 5

    def __post_init__(self) -> None:
        if self.draw_size < 1 or self.iterations < 1:
            raise ValueError("draw_size and iterations must be at least 1.")


DEFAULT_SETTINGS = Settings()


@dataclass(frozen=True)
class Profile:
    """Effect table enrichment and filtering options for one version of the analysis.

    Attributes:
        untested_frequencies: Frequency columns ignored when computing rarity labels.
        gene_lists: Gene lists included in ``sum_genes``; None includes all lists.
        drop_repeats: Whether to deduplicate rows before ranking CADD scores.
        control_drop_impacts: Additional impacts excluded for controls only.
    """

    untested_frequencies: tuple[str, ...]
    gene_lists: tuple[str, ...] | None = None
    drop_repeats: bool = False
    control_drop_impacts: tuple[str, ...] = ()


MAIN_PROFILE = Profile(untested_frequencies=("max_af",), drop_repeats=True)
LEGACY_PROFILE = Profile(
    untested_frequencies=("af", "gnomad_af", "max_af"), gene_lists=CORE_GENE_LISTS
)
VCF_PROFILE = Profile(
    untested_frequencies=("gnomad_af",),
    gene_lists=EXTENDED_GENE_LISTS,
    control_drop_impacts=("LOW",),
)
