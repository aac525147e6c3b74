"""A small synthetic study in which nearly every row exercises an edge case."""

import json
import math
import random

from raresift.operators.csq import CSQ_FIELDS
from raresift.schemas import EFFECT_FREQUENCY_COLUMNS
from tests.support import make_timestamp

CASES = ["case1", "case2", "Case3", "case 4", "case5", "cäse6"]
CONTROLS = [f"ctl{n}" for n in range(400)]
SEQUENCED = [*CASES, *CASES, *CONTROLS[:12], "unlisted", "nocohort"]

CHROMS = ["1", "chr1", "chr1", "12", "chrX", "chrchr1", "Chr1"]
GENES = [f"G{n}" for n in range(40)]
LISTS = ["DDD", "Lethal", "Misc", "DDR", "Candidate", "ddd", "gene", "A.b "]
IMPACTS = [
    "HIGH",
    "HIGH",
    "MODERATE",
    "MODERATE",
    "MODERATE",
    "LOW",
    "MODIFIER",
    "",
    "high",
]
TERMS = ["stop", "swap", "silent", "intron", " stop", "unlisted"]
NUMBERS = [
    "",
    "NA",
    None,
    "NaN",
    "inf",
    "1e999",
    "0x1p3",
    "1d",
    "0.1,0.2",
    "\t1",
    "-0",
    "+.5",
]
FREQUENCIES = ["0", "0.0", "1e-05", "0.01", " 0.03 ", "0.05", "0.051", "-0.1", "7"]
GENOTYPES = [
    "0/0",
    "0/1",
    "0/1",
    "1|0",
    "1/1",
    "1/2",
    "2|2",
    "./.",
    "./1",
    "1",
    "0/1/1",
    "01/1",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate edge-case rows for every study table, keyed by table name."""
    rng = random.Random(seed)
    ref_sequences = _reference_sequences(rng)
    return {
        "roster": _roster(rng),
        "vep_rows": _effects(rng),
        "allele_counts": _counts(rng),
        "pli_scores": [
            (
                f"T{gene}{n}",
                None,
                rng.choice([0.7, 0.9, 0.95, 0.69, 0.5, None, math.nan]),
            )
            for gene in GENES
            for n in range(2)
        ],
        "gene_lists": [
            (rng.choice([*GENES, "-", None]), rng.choice(LISTS)) for _ in range(170)
        ],
        "genome_tiles": _tiles(rng, ref_sequences),
        "vcf_records": _vcf_records(rng, ref_sequences),
        "vep_json": _documents(rng),
        "alignments": _alignments(rng, ref_sequences),
        "allele_scores": _scores(rng),
        "descent_segments": _segments(rng),
        "lookup_lines": _lookup_lines(),
        "fastq_reads": _fastq_reads(rng),
        "capture_regions": _capture_regions(rng, ref_sequences),
    }


def _fastq_reads(rng: random.Random) -> list[tuple]:
    name_suffixes = ["", "/1", "/2/1", "\tx"]
    return [
        (
            fastq_id,
            *(
                rng.choice(["a.1", "a.2"]),
                rng.choice([1, 2]),
                rng.choice([1, 1, 1, 2, 2, 2, 3]),
            ),
            rng.choice([f"r{rng.randrange(25)}"] * 9 + [""])
            + rng.choice(name_suffixes),
            rng.choice(["ACgN"] * 12 + ["", "ACGU", "ACG\n", None]),
            rng.choice(["!I~5"] * 12 + ["II", "II I", "IIIé", None]),
        )
        for fastq_id in rng.sample(range(900), 400)
    ]


def _capture_regions(
    rng: random.Random, ref_sequences: list[tuple[str, int, str]]
) -> list[tuple]:
    regions = []
    for region_id in range(60):
        chrom, start, _ = rng.choice(ref_sequences)
        start += rng.randrange(-3, 20)
        end = start + rng.choice([-2, 0, 1, 5, 30, 10**15])
        regions.append(
            (region_id, rng.choice([chrom, chrom, "chr2", "Un"]), start, end, None)
        )
    return regions


def _roster(rng: random.Random) -> list[tuple]:
    cohorts = {
        "case": CASES,
        "control": CONTROLS,
        None: ["nocohort"],
        "Case": ["miscased"],
    }
    categories = ["EARLY ARREST", "EARLY ARREST", "EARLY ARREST ", "early arrest", None]
    members = [
        (sample_id, cohort) for cohort in cohorts for sample_id in cohorts[cohort]
    ]
    return [(*member, rng.choice(categories)) for member in members]


def _frequency(rng: random.Random) -> str | None:
    return "-" if rng.random() < 0.93 else rng.choice(FREQUENCIES + NUMBERS)


def _cadd(rng: random.Random) -> str | None:
    return rng.choice(NUMBERS) if rng.random() < 0.2 else str(rng.randrange(-8, 30) / 4)


def _effects(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(700):
        pos = rng.randrange(1, 41)
        gene = GENES[pos - 1]
        coords = rng.choice(
            [pos] * 12 + [f"{pos}-{pos + 9}", f"{pos + 1}-{pos}", "x", f"0{pos}"]
        )
        row = {name: _frequency(rng) for name in EFFECT_FREQUENCY_COLUMNS} | {
            "cohort": rng.choice(["case", "case", "control"]),
            "uploaded_variation": f"v{pos}",
            "location": rng.choice(
                [f"{rng.choice(CHROMS)}:{coords}"] * 60 + ["", "chr", " 1:5"]
            ),
            "allele": rng.choice("AAAAAACa-"),
            "gene": rng.choice([gene] * 15 + [None, "", "-"]),
            "symbol": rng.choice([f"S{gene}"] * 25 + [None, "-", "shared"]),
            "feature": rng.choice([f"T{gene}{n}" for n in (0, 0, 1, 1, 2)] + [None]),
            "feature_type": rng.choice(["Transcript"] * 12 + ["transcript", None]),
            "consequence": ",".join(rng.sample(TERMS, rng.randrange(3))),
            "impact": rng.choice(IMPACTS),
            "sift": rng.choice(
                ["deleterious(0.01)", "tolerated(1)", "-", "odd(x)", None]
            ),
            "cadd_raw": _cadd(rng),
            "cadd_phred": _cadd(rng),
        }
        near_duplicates = [
            row,
            row | {"af": "0.00", "exon": ""},
            row | {"codons": "gCa/gTa"},
        ]
        rows += [row, *rng.sample(near_duplicates, rng.choice([0, 0, 0, 1, 2]))]
    return rows


def _counts(rng: random.Random) -> list[tuple]:
    raw_counts = (
        ["G:1\tA:1"] * 6
        + ["G:0\tA:2"] * 4
        + [" G:0 \t A:1  C:1 ", "G:2\tA:0", "G:0\tA:3"]
    )
    raw_counts += [None, "", "G:2", "G:1\tA:", "G:1\tA:1:1\tC:1", "x\t:1"]
    raw_counts += ["G:0\tA:1234567890", "G\ta:01"]
    return [
        (
            *(rng.choice(SEQUENCED), rng.choice(CHROMS), rng.randrange(1, 43), 2, 2),
            *(rng.choice(raw_counts), make_timestamp(rng.randrange(2, 6))),
        )
        for _ in range(1500)
    ]


def _reference_sequences(rng: random.Random) -> list[tuple[str, int, str]]:
    def random_bases(count: int) -> str:
        return "".join(rng.choices("ACGT", k=count))

    return [
        (
            "chr1",
            1,
            "GCACACAT" + random_bases(20) + "a" * 15 + "NNN" + random_bases(10),
        ),
        ("chr1", 990, "ca" * 12 + random_bases(12) + "TTG" * 5),
        ("12", 1900, random_bases(5) + "AC" * 450 + random_bases(5)),
        ("chrX", 40, "AAAA"),
    ]


def _tiles(
    rng: random.Random, ref_sequences: list[tuple[str, int, str]]
) -> list[tuple]:
    tiles = [("chr1", 5000, "")]
    for chrom, start, seq in ref_sequences:
        boundaries = sorted({0, len(seq), *rng.sample(range(len(seq)), 3)})
        tiles += [
            (chrom, start + a, seq[a:b]) for a, b in zip(boundaries, boundaries[1:])
        ]
    return tiles


def _call(rng: random.Random) -> str | None:
    likelihoods = [
        "-3,0,-4.5",
        "0,-1e1,-400",
        "-500,-501,-502",
        "0,x,-1",
        "0,-1",
        ".",
        "",
    ]
    values = [rng.choice(GENOTYPES), rng.choice(["23", ".", "1234567890", "+4"])]
    values.append(rng.choice([*likelihoods, "-1,-2,-3,0,-5,-6"]))
    return rng.choice([":".join(values)] * 8 + [values[0], "", ":7", None])


def _raw_site(rng: random.Random, ref_sequences: list[tuple[str, int, str]]) -> dict:
    chrom, start, seq = rng.choice(ref_sequences)
    offset = rng.choice(
        [rng.randrange(len(seq)), max(len(seq) - rng.randrange(1, 20), 0)]
    )
    ref = seq[offset : offset + rng.choice([1, 1, 2, 3, 5])]
    mutated = "".join(rng.choice([base, *"ACGT"]) for base in ref)
    alts = [
        mutated,
        mutated,
        ref[0],
        ref[-1],
        ref[:-2] or "T",
        ref + ref[-2:],
        ref[:2] + ref,
    ]
    alt = ",".join(
        rng.choices(alts * 4 + ["<DEL>", "*", ".", ""], k=rng.choice([1, 1, 1, 2]))
    )
    return {
        "origin": "sample",
        "chrom": rng.choice(["", "chr"]) + chrom.removeprefix("chr"),
        "pos": start + offset + rng.choice([0] * 15 + [1, -3]),
        "ref": ref,
        "alt": alt,
        "qual": rng.choice(
            ["30", "45.5", " 2.5e1 ", "20.001"] * 4 + ["20", ".", "inf", None]
        ),
    }


def _csq_entry(rng: random.Random, gene: str) -> str:
    values = {name: _frequency(rng) for name in CSQ_FIELDS if name.endswith("_af")} | {
        "allele": rng.choice(["A", "A", "C", "G", "-", "", "TT"]),
        "consequence": "swap&intron",
        "impact": rng.choice(IMPACTS),
        "symbol": f"S{gene}",
        "gene": gene,
        "feature_type": "Transcript",
        "feature": f"T{gene}{rng.randrange(3)}",
        "clin_sig": rng.choice(
            ["pathogenic", "x&likely_benign", "benign&pathogenic", ""]
        ),
        "cadd_raw": _cadd(rng),
    }
    fields = [values.get(name) or "" for name in CSQ_FIELDS]
    return "|".join(fields[: rng.choice([52] * 8 + [0, 1, 9])])


def _cohort_site(rng: random.Random) -> dict:
    pos = rng.randrange(1, 41)
    edge_case_alleles = [("G", "A,C"), ("GT", "G,GTT"), ("G", "."), ("G", "C,C")]
    ref, alt = rng.choice([("G", "A")] * 5 + edge_case_alleles)
    csq = ",".join(_csq_entry(rng, GENES[pos - 1]) for _ in range(rng.randrange(4)))
    info_values = [f"CSQ={csq}", f"XCSQ=A|x;CSQ={csq};CSQ=T|y"] * 4 + [
        "DP=3",
        "CSQ",
        None,
    ]
    site = {"chrom": rng.choice(CHROMS), "pos": pos, "ref": ref, "alt": alt}
    return site | {
        "origin": rng.choice(["case", "control"]),
        "info": rng.choice(info_values),
    }


def _vcf_records(
    rng: random.Random, ref_sequences: list[tuple[str, int, str]]
) -> list[dict]:
    sites = [_raw_site(rng, ref_sequences) for _ in range(150)] + [
        _cohort_site(rng) for _ in range(60)
    ]
    records = []
    for record_id in rng.sample(range(10_000), 900):
        site = rng.choice(sites)
        sample_ids = rng.choices(
            [*SEQUENCED, None], k=1 if site["origin"] == "sample" else 8
        )
        samples = [
            {"sample_id": sample_id, "call_text": _call(rng)}
            for sample_id in sample_ids
        ]
        records.append(
            site
            | {
                "record_id": record_id,
                "format_keys": rng.choice(
                    ["GT:DP:GL"] * 6 + ["GT:GL:DP", "GT:DP:DP", "GT", None]
                ),
                "samples": rng.choice([samples] * 20 + [[], None, [None, *samples]]),
                "written_at": make_timestamp(
                    rng.choice([7, 8]), rng.choice([0, 23]), rng.choice([0, 59])
                ),
            }
        )
    return records


def _document(rng: random.Random) -> str:
    def make_effects(id_field: str) -> list[dict | None] | None:
        entries = [
            {
                id_field: rng.choice([f"T{gene}0", f"T{gene}1", f"T{gene}1", None]),
                "gene_id": gene,
                "gene_symbol": f"S{gene}",
                "variant_allele": rng.choice("AAAC-"),
                "impact": rng.choice([*IMPACTS, None]),
                "consequence_terms": rng.choice(
                    [[most_severe], ["intron", most_severe, None], [], None]
                ),
            }
            for _ in range(rng.randrange(8))
        ]
        return rng.choice([entries, entries, [None, *entries], None])

    pos = rng.randrange(1, 41)
    gene = GENES[pos - 1]
    most_severe = rng.choice([*TERMS, *TERMS[:3], None])
    fields = [
        rng.choice(CHROMS),
        rng.choice([str(pos)] * 12 + [f"0{pos}", "1e3", "9" * 19]),
    ]
    fields += [
        ".",
        "G",
        rng.choice(["A", "A", "A,C", "C,A,A"]),
        "50",
        ".",
        ".",
        "GT:DP",
    ]
    fields += rng.choice([[rng.choice(GENOTYPES) + ":9"]] * 15 + [[], [":9", "1/1"]])
    population_freqs = [
        {"afr": 0, "eur": 0},
        {"afr": 0.05},
        {"afr": 1e-5, "eur": 0.2},
        {"afr": None},
        {},
    ]
    frequencies = {
        allele: rng.choice(population_freqs)
        for allele in rng.sample("TAC", rng.randrange(3))
    }
    known_variant = {"id": f"rs{pos}", "start": pos, "frequencies": frequencies}
    text = json.dumps(
        {
            "input": rng.choice(["", " "]) + rng.choice(["\t", " \t "]).join(fields),
            "most_severe_consequence": most_severe,
            "transcript_consequences": make_effects("transcript_id"),
            "regulatory_feature_consequences": make_effects("regulatory_feature_id"),
            "intergenic_consequences": make_effects("other_id"),
            "colocated_variants": rng.choice(
                [
                    [known_variant],
                    [known_variant, {}],
                    [{"id": "x"}, known_variant],
                    [],
                    None,
                ]
            ),
        }
    )
    # Deliberately corrupt a fraction of the synthetic documents.
    return rng.choice(
        [text] * 25 + [text[:-1], text + "}{", text.replace('"', "'"), "[]", "{}"]
    )


def _documents(rng: random.Random) -> list[tuple]:
    return [
        (n, rng.choice(CASES[:3]), _document(rng)) for n in rng.sample(range(5000), 450)
    ]


def _alignments(
    rng: random.Random, ref_sequences: list[tuple[str, int, str]]
) -> list[dict]:
    cigars = ["10M"] * 9 + "2S8M 8M2S 1H1S9M 4M2D6M 3M2I5M 2=1X3N7M3H 9M * M".split()
    flags = [(99, 147)] * 6 + [
        (0,),
        (16,),
        (73, 133),
        (1123, 1171),
        (99, 147, 355),
        (99, 147, 99),
    ]
    reads = []
    for fragment in range(260):
        chrom, start, _ = rng.choice(ref_sequences)
        sample_id = rng.choice(CASES[:2])
        qname = f"{rng.choice('rRé')}{fragment}"
        for flag in rng.choice(flags):
            reads.append(
                {
                    "sample_id": sample_id,
                    "qname": qname,
                    "flag": flag,
                    "rname": rng.choice(
                        [chrom] * 25 + ["*", "chrM", "2", "chr02", "Y"]
                    ),
                    "pos": start + rng.choice([0, 0, 0, 2, 12, -1]),
                    "cigar": rng.choice(cigars),
                    "seq": rng.choice(
                        ["".join(rng.choices("ACGTac", k=10))] * 20 + ["*"]
                    ),
                    "qual": rng.choice(
                        ["I" * 10] * 4 + ["/0#$!IIIII"] * 3 + ["*", "II"]
                    ),
                }
            )
    read_ids = rng.sample(range(5000), len(reads))
    common_fields = {"mapq": 60, "rnext": "=", "pnext": 0, "tlen": 0}
    return [
        read | common_fields | {"read_id": read_id}
        for read, read_id in zip(reads, read_ids)
    ]


def _scores(rng: random.Random) -> list[tuple]:
    return [
        (
            line_id,
            rng.choice(["cadd", "cadd", "fathmm_coding", "fathmm_noncoding"]),
            *(
                rng.choice(CHROMS),
                rng.randrange(1, 41),
                rng.choice("GT"),
                rng.choice("AAACa"),
            ),
            *rng.choices([None, math.nan, -0.5, 0.1, 0.2, 1.5, 2.25, 4.0], k=2),
        )
        for line_id in rng.sample(range(9000), 1500)
    ]


def _segments(rng: random.Random) -> list[tuple]:
    lengths = [
        0,
        -5,
        20,
        500_000,
        500_001,
        1_500_000,
        1_500_001,
        2_000_000,
        5_000_000,
        5_000_001,
    ]
    segments = []
    for _ in range(700):
        start = rng.choice([1, 1, 20, 2_000_001, 2_000_002])
        id1, id2 = rng.choices(rng.choice([SEQUENCED, CASES, CONTROLS[12:80]]), k=2)
        cm = rng.choice([10.0, 25.0, 9.99, 1.0, 1.0, None, math.nan])
        interval = (rng.choice(CHROMS), start, start + rng.choice(lengths))
        lod = rng.choice([3.5, None])
        kind = rng.choice(["hbd", "ibd"])
        segments.append((id1, 1, id2, 2, *interval, lod, cm, kind))
    return segments


def _lookup_lines() -> list[tuple]:
    files = {
        "terms.tsv": [
            "SO term\td\ta\tn\tIMPACT ",
            "silent\td\ta\tn\tHIGH",
            " stop \td\ta\tn\tHIGH ",
            "",
            "swap\td\ta\tn\tMODERATE",
            "silent\td\ta\tn\tLOW",
            "intron",
        ],
        "ranges.tsv": [
            "chr\tlows\tups\tfile_name",
            "chr1\t10\t20\tA",
            "1\t 20 \t30\t B \textra",
            "chr1\t12\t14\tnested",
            "chr1\t13\t14\tlater",
            "chr1\t9\t3\tbackwards",
            "chr12\t25\t999999999999999999\thuge",
            "chrX\tNA\tNA\tlost",
            "chrX\t1\t50",
            "",
        ],
        "sites.txt": ["chr1:5", " 1:7-9 ", "1:5", "", "chr", "X:12", "chr1:5"],
    }
    lines = [
        (file_name, line)
        for file_name, file_lines in files.items()
        for line in file_lines
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)][::-1]
