"""Tests that fingerprints depend only on a text's mid-frequency terms."""

import math
from collections import Counter, defaultdict

import regex
from pyspark.sql.functions import lit

from routetally.llm.fingerprints import (
    build_lexicon,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_edge_case_documents_df,
    make_documents_df,
    generate_text,
)
from tests.support import physical_plan, tuples


def test_fingerprints_match_iff_terms_in_idf_range_match(spark):
    texts = [f"{generate_text(n, 12)} every" for n in range(40)]
    texts += [
        ", ".join(reversed(texts[0].upper().split())),
        f"{texts[1]} {texts[1]} typo",
        texts[2][:-6],
    ]
    texts += ["rare", "odd"]
    term_sets = [set(regex.findall(r"[\p{L}\p{N}]+", text.lower())) for text in texts]
    doc_frequency = Counter(term for terms in term_sets for term in terms)
    lexicon_terms = {
        term
        for term, count in doc_frequency.items()
        if 0.5 <= math.log(len(texts) / count) <= 3.5
    }
    expected = defaultdict(set)
    actual = defaultdict(set)
    for doc_id, terms in enumerate(term_sets):
        expected[frozenset(terms & lexicon_terms) or texts[doc_id]].add(doc_id)

    docs = make_documents_df(spark, texts)
    lexicon = build_lexicon(docs, 0.5, 3.5)
    fingerprints = fingerprint(docs, lexicon)
    for doc_id, terms in tuples(fingerprints):
        actual[terms].add(doc_id)
    assert lexicon.count() == len(lexicon_terms)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )
    assert all({n, 40 + n} in actual.values() for n in range(3))
    assert "Python" not in physical_plan(
        fingerprints
    ) and "InArrow" not in physical_plan(fingerprints)


def test_similarity_decreases_as_more_terms_change(spark):
    shifts = [0, 3, 60, 300]
    docs = make_documents_df(
        spark,
        [" ".join(f"t{n}" for n in range(shift, shift + 300)) for shift in shifts],
    )
    fingerprints = fingerprint(docs, build_lexicon(docs, min_idf=0)).orderBy("doc_id")
    similarities = [
        value
        for (value,) in tuples(
            fingerprints.select(
                fingerprint_similarity(
                    "fingerprint", lit(fingerprints.first().fingerprint)
                )
            )
        )
    ]
    assert (
        1
        == similarities[0]
        > similarities[1]
        > 0.5
        > similarities[2]
        > similarities[3]
        == 0
    )


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents_df(spark)
    fingerprints = tuples(
        fingerprint(
            docs, build_lexicon(docs, min_idf=0), keys=["doc_id", "text", "term"]
        )
    )
    assert Counter(row[:3] for row in fingerprints) == Counter(
        (*row[:2], "mine") for row in EDGE_CASE_DOCUMENTS
    )
    texts = {row[1] or "" for row in fingerprints}
    assert (
        len({(row[1] or "", row[3]) for row in fingerprints})
        == len({row[3] for row in fingerprints})
        == len(texts)
    )
    empty_docs = make_documents_df(spark, [])
    assert tuples(fingerprint(empty_docs, build_lexicon(empty_docs))) == []
