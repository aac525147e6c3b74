"""Tests for flattening VEP JSON annotations, using hand-written documents."""

import json

import pytest

from raresift.operators.documents import (
    flatten_vep_variants,
    explode_most_severe_features,
    unreadable_documents,
)
from tests.support import make_df, rows


def document(pos=5, alt="A", call="0/1:9", **fields):
    vcf_line = f"chr1\t{pos}\t.\tG\t{alt}\t50\t.\t.\tGT:DP\t{call}"
    return json.dumps({**fields, "input": vcf_line, "most_severe_consequence": "stop"})


def make_effect(allele="A", term="stop", **fields):
    return {"variant_allele": allele, "consequence_terms": [term], **fields}


@pytest.fixture
def documents(spark):
    return lambda *texts: make_df(
        spark, "vep_json", [(n, "s", text) for n, text in enumerate(texts)]
    )


def test_alt_count_is_computed_per_allele(documents):
    docs_df = documents(
        document(1, "A,C", "1/2"), document(2, "A,C", "2|2"), document(3, "A", "./1")
    )
    assert dict(rows(flatten_vep_variants(docs_df), "index_x", "alt_count")) == {
        "1:1:/A": 1,
        "1:1:/C": 1,
        "1:2:/A": 0,
        "1:2:/C": 2,
        "1:3:/A": None,
    }


def test_rarity_uses_alt_frequencies_with_fallback_to_last_allele(documents):
    frequency_maps = [
        {},
        {"A": {"afr": 0, "eur": 0}},
        {"A": {"afr": 0.05}, "T": {"afr": 0.9}},
        {"T": {"afr": 0.01}, "C": {"afr": 0.051}},
    ]
    json_docs = (
        document(n, colocated_variants=[{"frequencies": m}])
        for n, m in enumerate(frequency_maps)
    )
    actual = rows(
        flatten_vep_variants(documents(*json_docs)), "doc_id", "freq_allele", "rare"
    )
    assert actual == [
        (0, None, "NOB"),
        (1, "A", "true"),
        (2, "A", "true"),
        (3, "C", "false"),
    ]


def test_transcripts_take_precedence_and_last_match_is_kept(documents):
    regulatory = {
        "regulatory_feature_consequences": [make_effect(regulatory_feature_id="R")]
    }
    transcripts = [
        make_effect(transcript_id="T1", impact="LOW"),
        make_effect(transcript_id="T1", impact="HIGH"),
        make_effect("C", transcript_id="T1", impact="MODIFIER"),
        make_effect(term="intron", transcript_id="T2"),
    ]
    json_docs = [
        document(1, transcript_consequences=transcripts, **regulatory),
        document(2, transcript_consequences=[], **regulatory),
        document(3, transcript_consequences=None, **regulatory),
    ]
    features = explode_most_severe_features(flatten_vep_variants(documents(*json_docs)))
    assert rows(features, "index_x", "element_id", "impact") == [
        ("1:1:/A", "T1", "HIGH"),
        ("1:3:/A", "R", None),
    ]


def test_rejects_malformed_json_but_tolerates_schema_mismatches(documents):
    schema_mismatch_docs = [
        document(1, colocated_variants="none"),
        document(2, transcript_consequences={"a": [1]}),
        document(3, colocated_variants=[{"frequencies": {"A": [0.1]}, "start": "x"}]),
    ]
    # These synthetic documents deliberately contain invalid JSON.
    malformed_docs = [
        document()[:-1],
        document() + document(),
        document(x=True).replace("true", "tru"),
    ]
    docs_df = documents(*schema_mismatch_docs, *malformed_docs)
    assert rows(flatten_vep_variants(docs_df), "doc_id") == [(0,), (1,), (2,)]
    assert rows(unreadable_documents(docs_df), "problem") == [("invalid JSON",)] * 3
