"""Secret detection using regex rules and formats inferred from labelled credentials.

Rules only detect a credential that has a known prefix or follows a keyword. Their matches, or any other labelled
credentials, are used to train one automaton per kind, which then recognises the same format in any context.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlake.llm.automata import Automaton, infer_automaton
from stintlake.llm.frames import (
    Columns,
    add_arrow_columns,
    flat_map,
    materialize,
    text_bytes,
)

SECRETS_SCHEMA = "secrets array<struct<kind: string, start: bigint, end: bigint, format: string, score: double>>"
# Kind assigned to secrets detected only by a learned format.
INFERRED_KIND = "format"
# The 66 characters allowed in a candidate token.
TOKEN_CHARACTERS = "[A-Za-z0-9+/_-]"
BITS_PER_TOKEN_CHARACTER = math.log2(66)

# (rule kind, full match start, full match end, captured value)
RuleMatch = tuple[str, int, int, str]


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports each leftmost match of ``pattern`` with at least ``min_length`` characters in ``group``.

    The pattern must behave the same in Python and in RE2, which is used to prefilter the texts.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def matches(self, text: str) -> list[RuleMatch]:
        captures = (
            (match.span(), match[self.group] or "")
            for match in re.finditer(self.pattern, text, re.ASCII)
        )
        return [
            (self.kind, *span, value)
            for span, value in captures
            if len(value) >= self.min_length
        ]


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class CredentialFormats:
    """One automaton per credential kind, plus the byte bigram costs of ordinary text in bits."""

    automata: Mapping[str, Automaton]
    pair_bits: np.ndarray

    def score(self, token: str) -> tuple[str | None, float | None]:
        """Return the most likely format of ``token`` and its log-likelihood ratio, in bits, over the best baseline.

        The baselines model non-secrets: ordinary text, a decimal number and a string with few distinct characters.
        """
        costs = (
            (automaton.bits(token), kind) for kind, automaton in self.automata.items()
        )
        bits, kind = min(costs, default=(math.inf, None))
        if bits == math.inf:
            return None, None
        byte_values = np.frombuffer(f" {token} ".encode(), np.uint8)
        n_distinct = len(set(token))
        text_bits = float(self.pair_bits[byte_values[:-1], byte_values[1:]].sum())
        number_bits = len(token) * math.log2(10) if token.isdigit() else math.inf
        low_entropy_bits = n_distinct * BITS_PER_TOKEN_CHARACTER + len(
            token
        ) * math.log2(n_distinct)
        return kind, min(text_bits, number_bits, low_entropy_bits) - bits


def _iter_rule_matches(
    texts: pa.Array, rules: Sequence[SecretRule]
) -> Iterator[tuple[str, list[RuleMatch]]]:
    """Yield each decoded text with its rule matches."""
    prefilter_masks = [
        pc.match_substring_regex(texts, rule.pattern).to_pylist() for rule in rules
    ]
    for raw, *flags in zip(texts.to_pylist(), *prefilter_masks):
        text = raw.decode(errors="replace")
        yield text, [
            match
            for rule, flag in zip(rules, flags)
            if flag
            for match in rule.matches(text)
        ]


def label_by_rules(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Return the ``kind`` and ``value`` of every secret that the rules match in ``docs``."""

    def extract_labels(texts: pa.Array) -> Iterator[Columns]:
        labels = [
            (kind, value)
            for _, matches in _iter_rule_matches(texts, rules)
            for kind, _, _, value in matches
        ]
        yield {
            "kind": [kind for kind, _ in labels],
            "value": [value for _, value in labels],
        }

    return flat_map(
        docs.select(text_bytes()), extract_labels, "kind string, value string"
    )


def _fit_byte_bigram_costs(docs: DataFrame) -> np.ndarray:
    """Fit a byte bigram model on the whole corpus. At most 65,536 counts are collected to the driver."""

    def count_bigrams(texts: pa.Array) -> Iterator[Columns]:
        data = np.frombuffer(
            b" ".join([b"", *texts.to_pylist(), b""]), np.uint8
        ).astype(np.uint16)
        counts = np.bincount(data[:-1] << 8 | data[1:])
        yield {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}

    totals = (
        flat_map(docs.select(text_bytes()), count_bigrams, "pair int, count bigint")
        .groupBy("pair")
        .sum("count")
    )
    bigrams, frequencies = (column.to_numpy() for column in totals.toArrow().columns)
    counts = 0.5 + np.bincount(bigrams, frequencies, 1 << 16).reshape(256, 256)
    return np.log2(counts.sum(axis=1, keepdims=True) / counts)


def learn_formats(
    labelled: DataFrame,
    docs: DataFrame,
    kinds: Sequence[str] = tuple(rule.kind for rule in SECRET_RULES),
    max_examples: int = 1000,
    max_example_length: int = 256,
) -> CredentialFormats:
    """Infer formats from ``labelled`` credentials (``kind``, ``value``) and fit a baseline text model on all ``docs``.

    Each of the ``kinds`` is fitted on at most ``max_examples`` distinct values of at most ``max_example_length``
    characters, sampled by hash. A kind without examples gets no automaton; null and empty values are ignored.
    """
    valid = materialize(
        labelled.select("kind", "value")
        .filter(F.length("value").between(1, max_example_length))
        .distinct()
    )
    samples = (
        valid.filter(F.col("kind") == kind)
        .orderBy(F.xxhash64("value"))
        .limit(max_examples)
        for kind in kinds
    )
    examples: dict[str, list[str]] = {}
    for kind, value in reduce(DataFrame.union, samples).collect():
        examples.setdefault(kind, []).append(value)
    return CredentialFormats(
        {kind: infer_automaton(values) for kind, values in examples.items()},
        _fit_byte_bigram_costs(docs),
    )


def find_secrets(
    docs: DataFrame,
    formats: CredentialFormats,
    rules: Sequence[SecretRule] = SECRET_RULES,
    min_length: int = 16,
    min_score: float = 20.0,
) -> DataFrame:
    """Add a ``secrets`` column of spans in code points, end exclusive, ordered by start and then by rule.

    A rule's span covers its full match, so an assignment starts at its keyword. Any other token with at least
    ``min_length`` characters and a score of at least ``min_score`` bits is reported in full with kind ``format``.
    Each span includes its value's most likely format and score, or nulls if no format matches. Each row is scanned
    in full and independently, regardless of its id; a null or empty text has no secrets.
    """
    candidate_pattern = re.compile(
        f"(?<!{TOKEN_CHARACTERS}){TOKEN_CHARACTERS}{{{min_length},}}"
    )

    def scan_text(text: str, matches: list[RuleMatch]) -> list[tuple]:
        secrets = [
            (kind, start, end, *formats.score(value))
            for kind, start, end, value in matches
        ]
        match_mask = bytearray(len(text))
        for _, start, end, _ in matches:
            match_mask[start:end] = b"\1" * (end - start)
        for token in candidate_pattern.finditer(text):
            kind, score = formats.score(token[0])
            if (
                kind is not None
                and score >= min_score
                and match_mask.find(0, *token.span()) >= 0
            ):
                secrets.append((INFERRED_KIND, *token.span(), kind, score))
        return sorted(secrets, key=lambda secret: secret[1])

    def scan_batch(texts: pa.Array) -> Columns:
        return {
            "secrets": [
                scan_text(text, matches)
                for text, matches in _iter_rule_matches(texts, rules)
            ]
        }

    return add_arrow_columns(docs, scan_batch, SECRETS_SCHEMA, text_bytes())
