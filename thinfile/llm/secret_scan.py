"""Detect credentials using three fixed regex patterns plus formats learned from examples.

One probabilistic automaton is inferred per kind of labelled credential, and a background automaton is inferred from the
corpus's ordinary long tokens. Every long token is then scored against them. A token is a secret if its likelihood under
some format is comparable to that of the format's training examples and far higher than under the background automaton.
Only drawing the bounded training sample requires a shuffle.
"""

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, filterfalse

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.llm.automata import Automaton, infer_automaton
from thinfile.llm.batches import to_struct_array, sliced_udf
from thinfile.llm.columns import with_struct_fields
from thinfile.llm.scratch import ScratchDir
from thinfile.operators.frames import union_all

# PATTERNS maps each kind to (regex, minimum value length). The full match is the span and group 1 is the secret value.
_SECRET_NAME_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
PATTERNS = {
    "assign": (rf"""{_SECRET_NAME_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": ("(AKIA[A-Z0-9]{16,})", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}

# Kind assigned to spans that are detected only by a learned format.
LEARNED_KIND = "format"

# Candidate tokens are maximal runs of hex, Base64 and URL-safe Base64 characters.
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{16,}"
_ALPHABET_SIZE = 68

SAMPLE_SIZE = 1000
MAX_EXAMPLE_LENGTH = 256
MIN_EXAMPLES = 20

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_EXAMPLE_TYPE = pa.struct([("kind", pa.string()), ("value", pa.string())])

Span = tuple[str, int, int]


@dataclass(frozen=True)
class CredentialFormat:
    """A learned credential format, with the minimum length and minimum per-character log likelihood of its examples."""

    automaton: Automaton
    shortest: int
    least_fit: float


@dataclass(frozen=True)
class Grammar:
    """Learned credential formats and the background automaton of ordinary tokens that they are compared against.

    A secret must be at least `min_odds` times more likely under a format than under the background automaton. It may
    be up to `leeway` times less likely than the format's examples, which tolerates an unexpected character.
    """

    formats: Mapping[str, CredentialFormat]
    ordinary: Automaton
    min_odds: float = 1e6
    leeway: float = 1e5

    def is_secret(self, token: str) -> bool:
        """Return whether the token matches any of the learned formats."""
        for fmt in self.formats.values():
            if len(token) >= fmt.shortest:
                log_likelihood = fmt.automaton.log_likelihood(token)
                fits_format = log_likelihood >= fmt.least_fit * len(token) - math.log(
                    self.leeway
                )
                if fits_format and log_likelihood - self.ordinary.log_likelihood(
                    token
                ) >= math.log(self.min_odds):
                    return True
        return False


def learn_grammar(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> Grammar:
    """Learn formats from all `PATTERNS` matches in `docs` and from optional extra `credentials` (`kind`, `value`).

    Each format and the background automaton are trained on at most `sample_size` distinct values of up to
    `MAX_EXAMPLE_LENGTH` characters. The values with the smallest hashes are sampled, so row order and duplicates do
    not affect the result. Kinds with fewer than `MIN_EXAMPLES` examples are skipped. Null kinds and values are
    ignored. Empty input produces no formats.
    """
    label_udf = sliced_udf(
        _extract_labelled_tokens, "array<struct<kind: string, value: string>>"
    )
    examples = docs.select(
        label_udf(F.col("text").cast("string")).alias("tokens")
    ).select(F.inline("tokens"))
    if credentials is not None:
        examples = examples.unionByName(credentials.select("kind", "value").dropna())

    values_by_kind = defaultdict(list)
    with ScratchDir(docs.sparkSession) as scratch:
        examples = scratch.keep(
            examples.filter(F.length("value").between(1, MAX_EXAMPLE_LENGTH)).distinct()
        )
        kinds = [
            None,
            *(
                row["kind"]
                for row in examples.select("kind").dropna().distinct().collect()
            ),
        ]
        by_hash = [F.xxhash64("value"), "value"]
        samples = (
            examples.filter(F.col("kind").eqNullSafe(kind))
            .orderBy(by_hash)
            .limit(sample_size)
            for kind in kinds
        )
        for kind, value in union_all(samples).collect():
            values_by_kind[kind].append(value)
    unlabelled = ["", *values_by_kind.pop(None, [])]
    formats = {
        kind: _learn_format(values)
        for kind, values in sorted(values_by_kind.items())
        if len(values) >= MIN_EXAMPLES
    }
    # Unlabelled secrets would contaminate the background automaton, so filter them out with a first-pass grammar.
    first_pass = Grammar(
        formats, infer_automaton(unlabelled, _ALPHABET_SIZE), min_odds=1
    )
    return Grammar(
        formats,
        infer_automaton(filterfalse(first_pass.is_secret, unlabelled), _ALPHABET_SIZE),
    )


def scan_secrets(
    docs: DataFrame, grammar: Grammar, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Add `secrets`, the detected spans, and `clean_text`, with each run of secret values replaced by `placeholder`.

    A span has a `kind`, a `start` and an exclusive `end`, measured in code points. An assignment's span includes the
    variable name, which is not secret and is left in `clean_text`. Spans are sorted by start, with ties in `PATTERNS`
    order; spans of different kinds may overlap. Null text is treated as empty. Rows are scanned independently,
    regardless of id. Existing columns are preserved unless an output column has the same name.
    """
    result_schema = (
        "secrets array<struct<kind: string, start: long, end: long>>, clean_text string"
    )
    scan_udf = sliced_udf(partial(_scan, grammar, placeholder), result_schema)
    docs = with_struct_fields(docs, scan_udf(F.col("text").cast("string")))
    return docs.withColumn(
        "clean_text", F.coalesce("clean_text", F.col("text").cast("string"), F.lit(""))
    )


def _learn_format(examples: list[str]) -> CredentialFormat:
    automaton = infer_automaton(examples, _ALPHABET_SIZE)
    per_char_log_likelihoods = (
        automaton.log_likelihood(example) / len(example) for example in examples
    )
    return CredentialFormat(
        automaton, min(map(len, examples)), min(per_char_log_likelihoods)
    )


def _find_matches(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[Span], list[Span], list[re.Match]]]:
    """Yield (row index, text, pattern spans, value spans, remaining candidates) for each text with a regex match."""
    # Prefilter the texts with Arrow's regex engine, which is much faster than Python's.
    patterns = {kind: pattern for kind, (pattern, _) in PATTERNS.items()} | {
        LEARNED_KIND: CANDIDATE_PATTERN
    }
    has_match = {
        kind: pc.match_substring_regex(texts, pattern).to_pylist()
        for kind, pattern in patterns.items()
    }
    for row_idx, flags in enumerate(zip(*has_match.values(), strict=True)):
        if not any(flags):
            continue
        text = texts[row_idx].as_py()
        matches = [
            (kind, match)
            for kind, (pattern, min_length) in PATTERNS.items()
            if has_match[kind][row_idx]
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        spans, value_spans = (
            _sort_by_start((kind, *match.span(group)) for kind, match in matches)
            for group in (0, 1)
        )
        starts, max_ends = [span[1] for span in value_spans], [
            0,
            *accumulate((span[2] for span in value_spans), max),
        ]
        candidates = (
            re.finditer(CANDIDATE_PATTERN, text)
            if has_match[LEARNED_KIND][row_idx]
            else ()
        )
        remaining = [
            match
            for match in candidates
            if max_ends[bisect_left(starts, match.start() + 1)] < match.end()
        ]
        yield row_idx, text, spans, value_spans, remaining


def _sort_by_start(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: span[1])


def _extract_labelled_tokens(texts: pa.Array) -> pa.Array:
    """Return each text's secrets labelled by kind, plus the candidates that match no pattern, with a null kind."""
    tokens = [[]] * len(texts)
    secret_regex = re.compile("|".join(pattern for pattern, _ in PATTERNS.values()))
    for row_idx, text, _, value_spans, candidates in _find_matches(texts):
        unlabelled = [
            (None, match[0])
            for match in candidates
            if not secret_regex.search(match[0])
        ]
        tokens[row_idx] = [
            (kind, text[start:end]) for kind, start, end in value_spans
        ] + unlabelled
    return pa.array(tokens, pa.list_(_EXAMPLE_TYPE))


def _scan(grammar: Grammar, placeholder: str, texts: pa.Array) -> pa.StructArray:
    """Return each text's secret spans and redacted text. The redacted text is null if no secrets were found."""
    secrets = [[]] * len(texts)
    clean_texts = [None] * len(texts)
    for row_idx, text, spans, value_spans, candidates in _find_matches(texts):
        learned_spans = [
            (LEARNED_KIND, *match.span())
            for match in candidates
            if grammar.is_secret(match[0])
        ]
        if spans or learned_spans:
            secrets[row_idx] = _sort_by_start(spans + learned_spans)
            clean_texts[row_idx] = _redact(
                text, _sort_by_start(value_spans + learned_spans), placeholder
            )
    return to_struct_array(
        secrets=pa.array(secrets, pa.list_(_SPAN_TYPE)),
        clean_text=pa.array(clean_texts, pa.string()),
    )


def _redact(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not parts:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
