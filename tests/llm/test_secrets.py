"""Tests for the secret-scanning automata against Python's `re` module. All credentials here are fake."""

import dataclasses
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.kernels.automata import Automaton
from lapsewatch.llm.secrets import (
    DEFAULT_RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    read_dataset_rows,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[bc]", "[^a]", "(?i:C)", "."]),
    lambda subpatterns: st.tuples(
        st.sampled_from(
            ["{}{}", "({}|{})", "({})*{}", "({})+{}", "{}({})?", "({}){{1,3}}{}"]
        ),
        subpatterns,
        subpatterns,
    ).map(lambda parts: parts[0].format(*parts[1:])),
    max_leaves=6,
)


def find_base_spans(text):
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def find_quoted_spans(text):
    key_prefix = (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
    )
    patterns = (
        rf"{key_prefix}{quote}((?:[^{quote}\\\r\n]|\\[^\r\n])+)" for quote in "\"'"
    )
    return [
        ("quoted", *m.span())
        for pattern in patterns
        for m in re.finditer(pattern, text or "")
        if len(m[1]) >= 8
    ]


@settings(max_examples=120, deadline=None)
@given(PATTERNS, st.text("abc", max_size=9))
def test_automaton_is_equivalent_to_regex(pattern, text):
    positions = range(len(text) + 1)
    content = text.encode()
    spans = [
        (a, b)
        for a in positions
        for b in positions[a:]
        if re.fullmatch(pattern, text[a:b])
    ]
    assert Automaton.of([pattern]).match_ends(content, 0) == [
        b for a, b in spans if a == 0
    ]
    combined = Automaton.of(["cc", pattern], anywhere=True)
    accept_set_ids = combined.accepts[
        combined.states_after(np.frombuffer(content, np.uint8))
    ]
    ends = [
        end
        for end, set_id in enumerate(accept_set_ids, 1)
        if 1 in combined.accept_sets[set_id]
    ]
    assert ends == sorted({b for _, b in spans})
    starts = Automaton.of([pattern], backwards=True).match_starts(content, ends)
    assert starts == sorted({a for a, _ in spans})


def test_equivalent_states_are_merged():
    assert len(Automaton.of(["(a|b)*abb"]).table) == 5
    assert len(Automaton.of(["xa+|yaa*|za*a"]).table) == 4


@pytest.mark.parametrize("secret", [r"(a)\1", "a(?=b)", "^a", "a+?", "a*"])
def test_unsupported_patterns_are_rejected(secret):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("odd", secret)])


def test_leftmost_match_takes_precedence_over_earlier_ending_match():
    result = SecretScanner([SecretRule("x", "abcd|bc")]).findings(
        pa.array(["abcd abc"])
    )
    assert [
        (finding["start"], finding["end"]) for finding in result["findings"][0].as_py()
    ] == [(0, 4), (6, 8)]


@pytest.mark.parametrize(("max_states", "is_split"), [(200_000, False), (400, True)])
def test_large_rule_set_matches_regex_reference(monkeypatch, max_states, is_split):
    monkeypatch.setattr("lapsewatch.llm.kernels.automata.MAX_STATES", max_states)
    rng = random.Random(6)
    rules = [SecretRule(str(n), f"{n}_[a-z]{{{1 + n % 3},}}") for n in range(300)]
    text = " ".join(
        f"{rng.randrange(400)}_{'k' * rng.randrange(5)}" for _ in range(2_000)
    )
    scanner = SecretScanner(rules)
    findings = scanner.findings(pa.array([text]))["findings"][0].as_py()
    expected = [
        (*match.span(), rule.kind)
        for rule in rules
        for match in re.finditer(rule.secret, text)
    ]
    assert sorted(
        (finding["start"], finding["end"], finding["kind"]) for finding in findings
    ) == sorted(expected)
    assert (len(scanner.combined) > 1) == is_split


def test_redacts_indented_or_escaped_private_keys_and_passwords_with_symbols():
    cases = {
        f"PRIVATE KEY-----{separator}{'M' * 64}{separator}Mw=={separator}-----END": f"PRIVATE KEY-----{separator}#-----END"
        for separator in ("\n    ", "\r\n\t", r"\n", r"\r\n", r"\\n")
    }
    cases |= {
        "password=Summer2024!xyz$tail ok": "password=# ok",
        "secret: 'a$b!c@d#e'": "secret: '#'",
    }
    assert SecretScanner(DEFAULT_RULES).redacted(pa.array(list(cases)), "#")[
        "text"
    ] == list(cases.values())


def test_redacts_quoted_values_up_to_closing_quote():
    # These passphrases are fake test data.
    cases = {
        'password = "my cat is grey" ok': 'password = "#" ok',
        "{'secret': 'él dijo \"sí\" ayer', 'user': 'ann lee'}": "{'secret': '#', 'user': 'ann lee'}",
        r'token:"one \" two three" ok': 'token:"#" ok',
        'passwd="never closed at all\nnext line': 'passwd="#\nnext line',
        'token = "a b" and "a long quotation"': None,
    }
    assert SecretScanner(DEFAULT_RULES).redacted(pa.array(list(cases)), "#")[
        "text"
    ] == list(cases.values())


def test_prefix_search_matches_full_pattern_search():
    rng = random.Random(8)
    fragments = ["token=", "secret: ", '"', "'", "\\", " ", "\n", "abc", "é"]
    texts = pa.array(["".join(rng.choices(fragments, k=60)) for _ in range(400)])
    prefix_rules = [rule for rule in DEFAULT_RULES if rule.opening]
    full_pattern_rules = [
        dataclasses.replace(rule, opening=None) for rule in prefix_rules
    ]
    actual, expected = (
        SecretScanner(rules).redacted(texts, "#")["text"]
        for rules in (prefix_rules, full_pattern_rules)
    )
    assert actual == expected
    assert sum(text is not None for text in actual) > 100


def test_findings_match_regex_reference(spark, in_small_parts):
    rng = random.Random(5)
    fragments = [
        "token",
        "PassWord",
        "passwd",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
    ]
    fragments += ["AKIA", "Q7" * 3, "a1" * 8, "0" * 15, "é", "😀", "\n", "x.y-z"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefghij",
        "f" * 16,
        "f" * 16,
        "secret=" + "token" * 40_000,
    ]
    result = index_by_doc_id(find_secrets(create_documents_df(spark, texts)))
    assert [
        [finding[:3] for finding in result[doc_id].findings]
        for doc_id in range(len(texts))
    ] == [
        sorted(
            find_base_spans(text) + find_quoted_spans(text), key=lambda span: span[1]
        )
        for text in texts
    ]
    assert {finding.kind for row in result.values() for finding in row.findings} == {
        "assign",
        "access",
        "hex",
        "quoted",
    }


def test_redacts_each_secret_kind_and_preserves_other_text(spark):
    cases = {
        f"é token = \"{'ab12' * 10}\" ok": 'é token = "[REDACTED]" ok',
        f"AKIA{'X' * 16} and ghp_{'Z' * 36}.": "[REDACTED] and [REDACTED].",
        f"xoxb-{'1-' * 9}Z eyJ{'Q' * 30}.{'R' * 30}": "[REDACTED] [REDACTED]",
        f"BEGIN PRIVATE KEY-----\n{'M' * 64}\n-----END": "BEGIN PRIVATE KEY-----\n[REDACTED]-----END",
        "password: short": "password: short",
        None: None,
    }
    result = index_by_doc_id(redact_secrets(create_documents_df(spark, cases)))
    assert [result[doc_id].text for doc_id in range(len(cases))] == list(cases.values())


def test_secret_spans_report_matches_reference(spark, small_dir):
    result = index_by_doc_id(queries.secret_spans(spark, small_dir))
    for row in read_dataset_rows(small_dir):
        base_spans = find_base_spans(row["text"])
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in base_spans
        )
        counts = [
            [span[0] for span in base_spans].count(kind)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(formatted_spans.encode()).hexdigest()
        all_spans = sorted(
            base_spans + find_quoted_spans(row["text"]), key=lambda span: span[1]
        )
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in all_spans
        )
        assert result[row["doc_id"]][1:] == (*counts, digest, formatted_spans)
