"""Tests for PII sanitisation against a pure-Python reference. All names, addresses and numbers are fictitious."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import regex

from lapsewatch.llm import queries
from lapsewatch.llm.personal_data import (
    IdentifierRule,
    SanitisationPolicy,
    find_revealing_terms,
    sanitise,
)
from tests.helpers import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    read_dataset_rows,
    generate_words,
    table,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *(
        "ann@site.test",
        "Ann@Site.test",
        "_bo@x.y",
        "@",
        "a@b",
        "10.0.0.1",
        "010.0.0.00001",
        "1.2.3.256",
    ),
    *(
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-9999",
        "+4111111111111111",
        "99999999999",
    ),
    *(".", "-", "+", " ", " ", " ", "\n", "😀", "﻿", "é", "İ", "ΑΣ", "7"),
]


def reference_entity(kind: str, value: str) -> object:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        octets = tuple(map(int, value.split(".")))
        return max(octets) <= 255 and octets
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0 and tuple(digits)
    return (
        value.lower() if kind == "email" else 10 <= len(digits) <= 15 and tuple(digits)
    )


def plain_scan(text: str) -> tuple[list[tuple], list[tuple]]:
    """Return the identifiers in a text as (start, end, kind, entity) and its terms as (start, end, term)."""
    identifiers = [
        (*match.span(), kind, entity)
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if (entity := reference_entity(kind, match[0]))
    ]
    masked_chars = list(text)
    for start, end, *_ in identifiers:
        masked_chars[start:end] = " " * (end - start)
    term_matches = regex.finditer(r"[\p{L}\p{M}\p{N}]+", "".join(masked_chars))
    return identifiers, [(*match.span(), match[0].lower()) for match in term_matches]


def reference_terms(texts: list[str], policy: SanitisationPolicy) -> dict[str, tuple]:
    """Map each revealing term to its disclosure score and longest safe stem, if any."""

    def get_stems(term: str) -> set[str]:
        return {term[:length] for length in policy.stems if len(term) > length}

    term_frequency = Counter()
    entity_frequency = Counter()
    term_cooccurrences = Counter()
    stem_cooccurrences = Counter()
    for identifiers, terms in map(plain_scan, texts):
        term_frequency.update({term for *_, term in terms})
        entity_frequency.update({identifier[2:] for identifier in identifiers})
        context_pairs = {
            (identifier[2:], term)
            for identifier in identifiers
            for start, end, term in terms
            if start >= identifier[0] - policy.context
            and end <= identifier[1] + policy.context
        }
        term_cooccurrences.update(context_pairs)
        stem_cooccurrences.update(
            {
                (entity, stem)
                for entity, term in context_pairs
                for stem in get_stems(term)
            }
        )
    stem_frequency = defaultdict(int)
    for term, n in term_frequency.items():
        stem_frequency |= {
            stem: max(stem_frequency[stem], n) for stem in get_stems(term)
        }

    def compute_disclosures(
        cooccurrences: Counter, frequencies: dict, min_count: int
    ) -> dict:
        max_scores = {}
        for (entity, term), pair_count in cooccurrences.items():
            prior = entity_frequency[entity] / len(texts)
            if pair_count >= min_count and prior < 1:
                pmi = math.log(pair_count / max(frequencies[term], pair_count) / prior)
                max_scores[term] = max(
                    max_scores.get(term, -math.inf), pmi / -math.log(prior)
                )
        return max_scores

    stem_disclosures = compute_disclosures(stem_cooccurrences, stem_frequency, 1)
    safe_stems = {
        stem
        for stem, score in stem_disclosures.items()
        if score <= policy.max_stem_disclosure
    }
    return {
        term: (score, max(get_stems(term) & safe_stems, default=None))
        for term, score in compute_disclosures(
            term_cooccurrences, term_frequency, policy.min_documents
        ).items()
        if score > policy.max_disclosure
    }


def reference_sanitise(
    rows: list[tuple], policy: SanitisationPolicy = SanitisationPolicy()
) -> list[tuple]:
    revealing_terms = reference_terms([text or "" for _, text in rows], policy)
    result = []
    for doc_id, text in rows:
        identifiers, terms = plain_scan(text := text or "")
        spans = [
            (start, end, kind, f"[{kind.upper()}]")
            for start, end, kind, _ in identifiers
        ]
        for start, end, term in terms:
            if term in revealing_terms:
                stem = revealing_terms[term][1]
                spans.append(
                    (
                        start,
                        end,
                        *(
                            ("generalised", stem + "*")
                            if stem
                            else ("removed", "[REMOVED]")
                        ),
                    )
                )
        spans.sort(key=lambda span: span[0])
        segments, cursor = [], 0
        for start, end, _, replacement in spans:
            if end > cursor:
                segments = [*segments, text[cursor:start], replacement]
                cursor = end
        findings = [
            dict(zip(("start", "end", "kind", "replacement"), span, strict=True))
            for span in spans
        ]
        result.append((doc_id, "".join(segments) + text[cursor:], findings))
    return result


def test_personal_data_report_matches_reference(spark, small_dir):
    def format_findings(findings: list[dict]) -> str:
        return ",".join(
            "{kind}:{start}:{end}".format(**finding) for finding in findings
        )

    expected = []
    for doc_id, _, findings in reference_sanitise(
        [(row["doc_id"], row["text"]) for row in read_dataset_rows(small_dir)]
    ):
        counts = (
            sum(finding["kind"] == kind for finding in findings) for kind in PATTERNS
        )
        base_spans = format_findings(
            [finding for finding in findings if finding["kind"] in PATTERNS]
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(base_spans.encode()).hexdigest(),
                format_findings(findings),
            )
        )
    assert_rows(queries.personal_data_spans(spark, small_dir), expected)
    assert any("generalised" in row[-1] for row in expected)
    assert (
        sum(bool(row[-1]) and not any(row[1:5]) for row in expected)
        <= len(expected) // 100
    )


def test_handles_edge_cases_duplicate_rows_and_column_name_collisions(
    spark, in_small_parts
):
    rng = random.Random(5)
    random_texts = [
        "".join(rng.choices([*FRAGMENTS, *generate_words(rng, 9)], k=25))
        for _ in range(300)
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + random_texts),
        *[(20, random_texts[8])] * 40,
        (None, random_texts[0]),
        (None, "x@y.z Uniq"),
    ]
    schema = "doc_id long, text string, findings int, prose int, hits int"
    docs_df = table(spark, [(*row, 1, 2, 3) for row in rows], schema)
    policy = SanitisationPolicy(context=12)
    terms_df = find_revealing_terms(docs_df, policy)
    expected = reference_terms([text or "" for _, text in rows], policy)
    assert_rows(
        terms_df, [(term, *score_and_stem) for term, score_and_stem in expected.items()]
    )
    assert_rows(sanitise(docs_df, policy, terms_df), reference_sanitise(rows, policy))


def test_name_linked_to_email_is_redacted_in_documents_without_the_email(spark):
    texts_with_email = [
        f"Letter {word} from Zebulon Quarterly, zq@mail.test" for word in "abcdefghi"
    ]
    unrelated_texts = [f"Letter {word} from the quartet" for word in "abcdefghi" * 20]
    texts = ["Zebulon Quarterly was ill.", *texts_with_email, *unrelated_texts]
    result = index_by_doc_id(
        sanitise(create_documents_df(spark, texts), SanitisationPolicy(min_documents=3))
    )
    assert result[0].text == "[REMOVED] quarte* was ill."
    assert result[1].text == "Letter a from [REMOVED] quarte*, [EMAIL]"
    assert [result[doc_id].text for doc_id in range(10, len(texts))] == unrelated_texts


def test_supports_custom_identifier_rules(spark):
    policy = SanitisationPolicy([IdentifierRule("illness", r"(?i)\bgout\b")], stems=())
    result = index_by_doc_id(
        sanitise(
            create_documents_df(spark, ["Gout needs colchicine", "rest needs time"]),
            policy,
        )
    )
    assert [result[0].text, result[1].text] == [
        "[ILLNESS] needs [REMOVED]",
        "rest needs time",
    ]


def test_handles_long_character_runs_and_many_matches(spark):
    long_runs = [
        "7" * 400_000,
        "1 " * 200_000,
        "x" * 400_000 + " @",
        "+1" + " " * 400_000,
    ]
    texts = [*long_runs, "a@" + "b." * 100_000 + "c", "é 10.0.0.1 " * 50_000]
    result = index_by_doc_id(sanitise(create_documents_df(spark, texts)))
    assert [result[doc_id].text for doc_id in range(4)] == long_runs
    assert result[4].text == "[EMAIL]"
    assert result[5].text == "[REMOVED] [IP] " * 50_000


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    result_df = sanitise(create_documents_df(spark, []))
    assert result_df.count() == 0
    sanitise(create_documents_df(spark, ["Ann a@b.c", "b"]).repartition(2)).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
