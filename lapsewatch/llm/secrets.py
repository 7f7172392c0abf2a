"""Detect and redact credentials by compiling all rules into one deterministic automaton (DFA).

A single pass over the bytes finds the match ends of all rules, however many there are. Only at
those rare positions does a per-rule reverse DFA scan back to the start. There is no backtracking.
Rules that would cause a state explosion when combined are split across a few automata instead.
"""

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import (
    Columns,
    with_kernel_result,
    map_documents,
    replace_text,
)
from lapsewatch.llm.kernels import arrays
from lapsewatch.llm.kernels.automata import SEPARATOR, Automaton
from lapsewatch.llm.kernels.words import byte_to_char_offsets

PLACEHOLDER = "[REDACTED]"

_FINDINGS_SCHEMA = (
    "findings array<struct<kind: string, start: long, end: long, secret_start: long>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: a prefix (`lead`), such as a setting name, followed by the `secret`.

    Each rule finds its non-overlapping leftmost-longest matches, then drops those whose secret is
    shorter than `min_length` characters. Patterns are matched against UTF-8 bytes.

    A secret pattern that matches almost any text would double the state count of all other rules.
    Such a rule defines an `opening`: a pattern that starts each of its secrets and is itself a valid
    secret. The combined pass searches only for the opening, and the match is then extended to its end.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1
    opening: str | None = None

    @property
    def pattern(self) -> str:
        """The regular expression for the full match."""
        return f"(?:{self.lead})(?:{self.secret})"

    @property
    def searched(self) -> str:
        """The regular expression that the combined pass searches for."""
        return f"(?:{self.lead})(?:{self.opening or self.secret})"


_SETTING_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
_ASSIGNMENT_PATTERN = f"""{_SETTING_PATTERN}["']?"""

# A literal or JSON-escaped line break, followed by the next line's indentation.
_NEWLINE_PATTERN = r"(?:[\r\n]|\\+[rn])[\x20\t]*"

# Values assigned to a sensitive name, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule("assign", r"[A-Za-z0-9+/_.=-]+", lead=_ASSIGNMENT_PATTERN, min_length=8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    # Counting all 32 digits in the automaton would multiply the states of every other rule.
    SecretRule("hex", r"[0-9a-f]{12,}", min_length=32),
)

# Adds credentials with publicly documented formats, and assigned values that contain symbols or
# are quoted. A quoted value ends at its closing quote or, if unterminated, at the end of the line.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=15),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_.-]+", min_length=60),
    SecretRule(
        "private_key",
        rf"(?:[A-Za-z0-9+/=]|\\/|{_NEWLINE_PATTERN})+",
        lead=rf"PRIVATE KEY-----(?:{_NEWLINE_PATTERN})+",
        min_length=60,
    ),
    SecretRule(
        "password",
        r"""[\w+/.=-]*[!#$%&*?@^~][^\s"']*""",
        lead=_ASSIGNMENT_PATTERN,
        min_length=8,
    ),
    *(
        SecretRule(
            "quoted",
            f"(?:{char_pattern})+",
            _SETTING_PATTERN + quote,
            min_length=8,
            opening=char_pattern,
        )
        for quote, char_pattern in (
            ('"', r'[^"\\\r\n]|\\[^\r\n]'),
            ("'", r"[^'\\\r\n]|\\[^\r\n]"),
        )
    ),
)


class _RuleAutomata:
    """Automata that resolve one rule's matches from candidate end offsets."""

    def __init__(self, rule: SecretRule) -> None:
        if re.fullmatch(rule.secret, ""):
            raise ValueError(f"The secret of rule {rule.kind} may be empty")
        self._min_length = rule.min_length
        self._forwards = Automaton.of([rule.pattern])
        self._lead = Automaton.of([rule.lead])
        self._backwards = Automaton.of([rule.pattern], backwards=True)
        self._secret_backwards = Automaton.of([rule.secret], backwards=True)

    def matches(
        self, content: memoryview, ends: Sequence[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the (start, end, secret start) byte offsets of each match."""
        end = 0
        for start in self._backwards.match_starts(content, ends):
            if start >= end:
                end = self._forwards.match_ends(content, start)[-1]
                match = bytes(content[start:end])
                secret_starts = self._secret_backwards.match_starts(match, [len(match)])
                secret_offset = max(
                    set(secret_starts).intersection(self._lead.match_ends(match, 0))
                )
                if (
                    len(match[secret_offset:].decode(errors="ignore"))
                    >= self._min_length
                ):
                    yield start, end, start + secret_offset


class SecretScanner:
    """A compiled rule set. Its size depends only on the rules."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._kinds = pa.array([rule.kind for rule in rules], pa.string())
        self._each = [_RuleAutomata(rule) for rule in rules]
        self.combined = Automaton.searching([rule.searched for rule in rules])

    def _matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's row, rule index and three character offsets, sorted by start and rule."""
        content, bounds = arrays.unpack_binary(texts)
        content = np.insert(content, bounds[1:], SEPARATOR)
        bounds = bounds + np.arange(len(bounds))
        ends_by_rule = defaultdict(lambda: array("q"))
        buffer = content.data
        for rule_offset, automaton in self.combined:
            for rule_index, end in automaton.endings(content):
                ends_by_rule[rule_offset + rule_index].append(end)
        matches = sorted(
            (start, rule_index, end, secret_start)
            for rule_index, rule_ends in ends_by_rule.items()
            for start, end, secret_start in self._each[rule_index].matches(
                buffer, rule_ends
            )
        )
        matches = np.array(matches, np.int64).reshape(-1, 4)
        rows = np.searchsorted(bounds, matches[:, 0], "right") - 1
        offsets = byte_to_char_offsets(
            content, np.column_stack([bounds[rows], matches[:, [0, 2, 3]]])
        )
        return rows, matches[:, 1], offsets[:, 1:] - offsets[:, :1]

    def findings(self, texts: pa.Array) -> Columns:
        """Return the `findings` column for a batch of texts."""
        rows, rule_indices, offsets = self._matches(texts)
        fields = [self._kinds.take(rule_indices), *offsets.T]
        findings = pa.StructArray.from_arrays(
            fields, ["kind", "start", "end", "secret_start"]
        )
        return {
            "findings": arrays.to_list_array(
                findings, np.searchsorted(rows, range(len(texts) + 1))
            )
        }

    def redacted(self, texts: pa.Array, placeholder: str) -> Columns:
        """Return the `text` column with merged secret spans replaced; null for texts without secrets."""
        rows, _, offsets = self._matches(texts)
        result = [None] * len(texts)
        for row in np.unique(rows):
            text, parts, cursor = texts[row].as_py(), [], 0
            for start, end in sorted(offsets[rows == row][:, [2, 1]].tolist()):
                if start > cursor or not parts:
                    parts += [text[cursor:start], placeholder]
                cursor = max(cursor, end)
            result[row] = "".join([*parts, text[cursor:]])
        return {"text": result}


@cache
def _get_scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return each document's `findings`: an array of `kind`, `start`, `end` and `secret_start`.

    Offsets are in code points and `end` is exclusive. Findings from different rules may overlap;
    they are sorted by start, then by rule order. A null or empty text has no findings. Every input
    row produces a result, including duplicates and rows with a null id.

    Long texts are scanned in chunks, with a few copies of the text held in memory. Empty input
    returns no rows. Other columns are not read and may have any name.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(
        _get_scanner(tuple(rules))
    )
    return map_documents(
        docs, lambda texts: broadcast_scanner.value.findings(texts), _FINDINGS_SCHEMA
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret with `placeholder`, keeping its prefix, as in `password=[REDACTED]`.

    Overlapping or adjacent secrets are merged into one placeholder. All rows and columns are kept,
    and `n_chars` is updated if present. Null texts and texts without secrets are unchanged.

    Long texts are scanned in chunks, with a few copies of the text held in memory. Empty input
    returns no rows. Other columns may have any name.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(
        _get_scanner(tuple(rules))
    )
    scanned = with_kernel_result(
        docs,
        lambda texts: broadcast_scanner.value.redacted(texts, placeholder),
        "text string",
    )
    return replace_text(scanned, F.col("found.text"))
