"""Brute-force reference implementations of the operators, suitable for small inputs only."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return tokenize((text or "").encode().lower().decode())


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def near_duplicate_groups(texts: dict, width: int, min_similarity: str) -> list[tuple]:
    words_by_id = {doc_id: tokenize_lowercase(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: set(windows(words, min(width, len(words)))) if words else set()
        for doc_id, words in words_by_id.items()
    }
    threshold, edges = Fraction(min_similarity), []
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            edges.append((left, right))
    return [
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in components(texts, edges).items()
    ]


def remove_repeated_windows(texts: dict, width: int) -> dict[int, list[str]]:
    """Return each document's words, excluding those in n-grams that also occur in a document with a smaller id."""
    seen_ngrams, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words = tokenize(texts[doc_id])
        ngrams = windows(words, width)
        covered = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(width)
        }
        remaining_words[doc_id] = [
            word for position, word in enumerate(words) if position not in covered
        ]
        seen_ngrams.update(ngrams)
    return remaining_words


def compute_text_metrics(text: str | None) -> tuple:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngram_counts = Counter(windows(words, 8))
    covered = {
        start + offset
        for start, ngram in enumerate(windows(words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered),
        failed,
    )


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries.items():
        scores = {
            candidate_id: sum(a * b for a, b in zip(query, vector))
            for candidate_id, vector in candidates.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id},
            key=lambda candidate_id: (-scores[candidate_id], candidate_id),
        )[:k]
        hits += [
            (query_id, rank, candidate_id, scores[candidate_id])
            for rank, candidate_id in enumerate(top_ids, 1)
        ]
    return hits


class ReferencePPM:
    """Reference PPM model with escape method C and full exclusion, evaluated one symbol at a time."""

    def __init__(self, training: Iterable[str | None], order: int):
        self.order = order
        self.trie = defaultdict(Counter)
        for text in training:
            for context, symbol in self.steps(text):
                for start in range(order + 1):
                    self.trie[context[start:]][symbol] += 1

    def steps(self, text: str | None) -> list[tuple[bytes, int]]:
        padded = (
            b"\xfe" * self.order + " ".join(tokenize_lowercase(text)).encode() + b"\xff"
        )
        return [
            (padded[end - self.order : end], padded[end])
            for end in range(self.order, len(padded))
        ]

    def chance(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                candidate: count
                for candidate, count in self.trie[context[start:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.chance(*step)) for step in self.steps(text))
