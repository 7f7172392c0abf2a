"""Sanitise personal data (PII) and the terms that could re-identify it (Sánchez and Batet 2016).

The protected entities are the email addresses, IP addresses, card numbers and phone numbers in the
corpus. Masking them is not enough if a rare name nearby still identifies the owner. An entity c has
information content IC(c) = -log p(c), of which a term t discloses PMI(c; t) = log p(c | t) / p(c).
Both are estimated from document frequencies over the whole corpus. A term that discloses too much of
any entity is truncated to its longest safe stem, or redacted, wherever it occurs.

Only built-in Spark functions are used; there are no Python UDFs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import select_id_and_text, materialise
from lapsewatch.llm.spans import (
    SubstringFn,
    bind_once,
    matches,
    replace_spans,
    with_substring_fn,
)
from lapsewatch.operators.joins import can_broadcast, broadcast_or_salted_join

GENERALISED, REMOVED = "generalised", "removed"
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _normalise_ip_address(value: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda octet: octet.try_cast("int"))
    return F.when(F.forall(octets, lambda octet: octet <= 255), octets.cast("string"))


def _normalise_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
        weighted = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
        total = F.aggregate(
            weighted, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
        )
        return total % 10 == 0

    return bind_once(
        _extract_digits(value),
        lambda digits: F.when(
            F.length(digits).between(14, 19) & passes_luhn(digits), digits
        ),
    )


def _normalise_phone_number(value: Column) -> Column:
    return bind_once(
        _extract_digits(value),
        lambda digits: F.when(F.length(digits).between(10, 15), digits),
    )


@dataclass(frozen=True)
class IdentifierRule:
    """Detects one kind of protected entity as the leftmost non-overlapping matches of a Java regex `pattern`.

    `entity` normalises a match so that its variants are counted together, or returns null if the
    match is invalid. `clue` is a literal prefilter: texts that do not contain it are skipped.
    """

    kind: str
    pattern: str
    entity: Callable[[Column], Column] = F.lower
    clue: str = ""


# Quantifiers are possessive and a failed match is not retried from the middle of a run. This does not
# change the matches, but avoids JVM stack overflows and quadratic time on long runs.
IDENTIFIER_RULES = (
    IdentifierRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    IdentifierRule(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _normalise_ip_address,
    ),
    IdentifierRule("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _normalise_card_number),
    IdentifierRule(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _normalise_phone_number, clue="+"
    ),
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """The identifiers to protect and their disclosure thresholds.

    A term co-occurs with an entity if it lies entirely within `context` characters of it. The term
    is sanitised if they co-occur in at least `min_documents` documents and it discloses more than
    `max_disclosure` of the entity's information content. It may be replaced by a stem (a prefix
    whose length is in `stems`) that discloses at most `max_stem_disclosure` of any entity.
    """

    identifiers: Sequence[IdentifierRule] = IDENTIFIER_RULES
    context: int = 60
    min_documents: int = 1
    max_disclosure: float = 0.95
    stems: Sequence[int] = (2, 4, 6)
    max_stem_disclosure: float = 0.6


def _find_identifiers(text: Column, rules: Sequence[IdentifierRule]) -> Column:
    """Return valid matches as (`start`, `order`, `end`, `kind`, `entity`), sorted by start and rule order."""

    def match_rule(order: int, rule: IdentifierRule) -> Column:
        candidates = F.transform(
            matches(text, rule.pattern),
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit(order).alias("order"),
                match["end"].alias("end"),
                F.lit(rule.kind).alias("kind"),
                rule.entity(match["value"]).alias("entity"),
            ),
        )
        valid_matches = F.filter(candidates, lambda match: match["entity"].isNotNull())
        return F.when(text.contains(rule.clue), valid_matches).otherwise(F.array())

    return F.sort_array(
        F.concat(*(match_rule(*indexed_rule) for indexed_rule in enumerate(rules)))
    )


def _scan_documents(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return each document with its `identifiers` and `prose`, the text with those replaced by spaces."""
    text = F.col("text")
    with_identifiers = select_id_and_text(docs).withColumn(
        "identifiers", _find_identifiers(text, policy.identifiers)
    )
    masked_text = replace_spans(
        text, F.col("identifiers"), lambda _, width: F.repeat(F.lit(" "), width)
    )
    return with_identifiers.withColumn("prose", masked_text)


def _extract_terms(text: Column) -> Column:
    """Split text into lowercase alphanumeric terms, or a single empty string if there are none."""
    return F.split(
        F.lower(F.trim(F.regexp_replace(text, f"[^{_TERM_CHARACTERS}]+", " "))), " "
    )


def _extract_mentions(scanned_docs: DataFrame, context_chars: int) -> DataFrame:
    """Return one row per identifier match with its `document`, hashed `entity` and context `terms`."""
    padding = F.lit(" " * (context_chars + 1))
    partial_term_pattern = (
        rf"\A[{_TERM_CHARACTERS}]++|(?<![{_TERM_CHARACTERS}])[{_TERM_CHARACTERS}]++\z"
    )

    def build_mention(match: Column, substring: SubstringFn) -> Column:
        window = substring(match["start"], match["end"] + 2 * (context_chars + 1))
        return F.struct(
            F.unhex(F.md5(F.concat_ws(":", match["kind"], match["entity"]))).alias(
                "entity"
            ),
            F.array_remove(
                _extract_terms(F.regexp_replace(window, partial_term_pattern, "")), ""
            ).alias("terms"),
        )

    mention_array = with_substring_fn(
        F.concat(padding, "prose", padding),
        lambda substring: F.transform(
            "identifiers", lambda match: build_mention(match, substring)
        ),
    )
    indexed_docs = scanned_docs.withColumn("document", F.monotonically_increasing_id())
    mentions = indexed_docs.select(
        "document", F.inline(F.when(F.size("identifiers") > 0, mention_array))
    )
    return materialise(mentions, "identifier-mentions")


def _compute_disclosures(
    cooccurrences: DataFrame, frequencies: DataFrame, min_documents: int
) -> DataFrame:
    """Compute the maximum fraction of any entity's information content that each `term` discloses.

    Equally frequent entities are pre-aggregated per term, so a common term contributes only a few
    rows to the join with `frequencies` instead of one row per entity.
    """
    cooccurrence_count = F.col("together")
    term_counts = (
        cooccurrences.groupBy("term", "entity", "information")
        .agg(F.count_distinct("document").alias("together"))
        .filter(cooccurrence_count >= min_documents)
        .groupBy("term", "information")
        .agg(F.max(cooccurrence_count).alias("together"))
    )
    conditional_information = F.log(
        F.greatest("n_documents", cooccurrence_count) / cooccurrence_count
    )
    disclosure = F.max(1 - conditional_information / F.col("information")).alias(
        "disclosure"
    )
    return term_counts.join(frequencies, "term").groupBy("term").agg(disclosure)


def _explode_stems(policy: SanitisationPolicy) -> Column:
    """Explode `term` into its stems, keeping only those shorter than the term itself."""
    stems = (
        F.when(F.length("term") > length, F.left("term", F.lit(length)))
        for length in policy.stems
    )
    return F.explode(F.array_compact(F.array(*stems).cast("array<string>")))


def find_revealing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return a materialised table of each `term` to sanitise, its `disclosure` and its safe `stem`, if any.

    Every row counts as a document, including duplicates. An entity present in every document has
    zero information content, so no term discloses it. A stem uses the document frequency of its most
    frequent term, which may overestimate its disclosure but never underestimates it.
    """
    scanned_docs = _scan_documents(docs, policy)
    n_documents = docs.count()
    mentions = _extract_mentions(scanned_docs, policy.context)
    entity_frequencies = mentions.groupBy("entity").agg(
        F.count_distinct("document").alias("n")
    )
    entities = entity_frequencies.filter(F.col("n") < n_documents).select(
        "entity", F.log(n_documents / F.col("n")).alias("information")
    )
    weighted_mentions = broadcast_or_salted_join(
        mentions, materialise(entities, "entities"), ["entity"]
    )
    cooccurrences = weighted_mentions.withColumn("term", F.explode("terms"))

    doc_terms = scanned_docs.select(
        F.explode(F.array_distinct(_extract_terms(F.col("prose")))).alias("term")
    )
    term_counts = doc_terms.groupBy("term").agg(F.count("*").alias("n_documents"))
    frequencies = materialise(term_counts, "term-frequencies")
    disclosures = _compute_disclosures(cooccurrences, frequencies, policy.min_documents)
    disclosures = materialise(
        disclosures.filter(F.col("disclosure") > policy.max_disclosure), "disclosures"
    )

    by_stem = frequencies.withColumn("term", _explode_stems(policy)).groupBy("term")
    stem_frequencies = by_stem.agg(F.max("n_documents").alias("n_documents"))
    stems = _compute_disclosures(
        cooccurrences.withColumn("term", _explode_stems(policy)), stem_frequencies, 1
    )
    safe_stems = stems.filter(F.col("disclosure") <= policy.max_stem_disclosure)
    safe_stems = materialise(
        safe_stems.select(F.col("term").alias("stem")), "safe-stems"
    )
    candidates = broadcast_or_salted_join(
        disclosures.select("term", _explode_stems(policy).alias("stem")),
        safe_stems,
        ["stem"],
    )
    longest_stems = candidates.groupBy("term").agg(F.max("stem").alias("stem"))
    return materialise(
        disclosures.join(longest_stems, "term", "left"), "revealing-terms"
    )


def _with_term_hits(scanned_docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Add `hits`: the term index (`place`) and `stem` of each revealing term, or null if there are none.

    The terms and the hits are each broadcast only if their measured size is small enough.
    """
    join_keys = {
        "id_key": F.coalesce("doc_id", F.lit(0)),
        "text_key": F.xxhash64("text"),
    }
    keyed_docs = scanned_docs.withColumns(join_keys)
    occurrences = keyed_docs.select(
        *join_keys, F.posexplode(_extract_terms(F.col("prose"))).alias("place", "term")
    )
    hits = broadcast_or_salted_join(occurrences, terms.select("term", "stem"), ["term"])
    hits = materialise(hits.select(*join_keys, "place", "stem"), "revealing-hits")
    hits_by_doc = hits.groupBy(*join_keys).agg(
        F.collect_set(F.struct("place", "stem")).alias("hits")
    )
    return broadcast_or_salted_join(
        keyed_docs, hits_by_doc, list(join_keys), "left", can_broadcast(hits)
    )


def _finding_struct(
    span: Column, order: Column, kind: Column, replacement: Column
) -> Column:
    fields = span["start"], order, span["end"], kind, replacement
    names = "start", "order", "end", "kind", "replacement"
    return F.struct(
        *(field.alias(name) for field, name in zip(fields, names, strict=True))
    )


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    terms: DataFrame | None = None,
) -> DataFrame:
    """Return the `doc_id`, sanitised `text` and `findings` of each row.

    A finding has `start` and `end` offsets in code points of the original text, a `kind` and a
    `replacement`: a placeholder such as `[EMAIL]` for an identifier, a stem followed by `*` for a
    `GENERALISED` term, and `REDACTION_PLACEHOLDER` for a `REMOVED` term. Findings are sorted by start
    and then by rule order; identifiers may overlap. `terms` defaults to `find_revealing_terms(docs, policy)`.

    A null text is treated as empty and has no findings. Long texts are not chunked and need about
    fifty times their size in memory. Every row produces a result, including duplicates and rows with
    a null id. Empty input returns no rows. Columns other than `doc_id` and `text` are ignored.
    """
    terms = find_revealing_terms(docs, policy) if terms is None else terms

    def build_identifier_finding(match: Column) -> Column:
        replacement = F.concat(F.lit("["), F.upper(match["kind"]), F.lit("]"))
        return _finding_struct(match, match["order"], match["kind"], replacement)

    def build_term_finding(span: Column, stem: Column) -> Column:
        kind = F.when(stem.isNull(), REMOVED).otherwise(GENERALISED)
        replacement = F.coalesce(
            F.concat(stem, F.lit("*")), F.lit(REDACTION_PLACEHOLDER)
        )
        return _finding_struct(span, F.lit(len(policy.identifiers)), kind, replacement)

    term_findings = bind_once(
        matches(F.col("prose"), f"[{_TERM_CHARACTERS}]+"),
        lambda spans: F.transform(
            "hits", lambda hit: build_term_finding(spans[hit["place"]], hit["stem"])
        ),
    )
    term_findings = F.when(F.col("hits").isNotNull(), term_findings).otherwise(
        F.array()
    )
    sorted_findings = F.sort_array(
        F.concat(F.transform("identifiers", build_identifier_finding), term_findings)
    )
    findings = F.transform(sorted_findings, lambda finding: finding.dropFields("order"))
    with_findings = _with_term_hits(_scan_documents(docs, policy), terms).withColumn(
        "findings", findings
    )
    text = replace_spans(
        F.col("text"), F.col("findings"), lambda finding, _: finding["replacement"]
    )
    return with_findings.select("doc_id", text.alias("text"), "findings")
