"""Brute-force reference implementations of the operators."""

import hashlib
import re

import numpy as np
import xxhash

_HIGH_CONFIDENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def contamination(
    documents: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    """Return (doc ID, word count, matched word count, matched item IDs) for each document."""
    item_ids_by_phrase: dict[tuple, set] = {}
    for item_id, text in items:
        words = terms(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_phrase.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    lengths = set(map(len, item_ids_by_phrase))
    rows = []
    for doc_id, text in documents:
        words = terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (
                    phrase := tuple(words[start : start + length])
                ) in item_ids_by_phrase:
                    matched_positions |= set(range(start, start + length))
                    matched_item_ids |= item_ids_by_phrase[phrase]
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return rows


def find_phrase_positions(words: list[str], phrase: list[str], slop: int) -> set[int]:
    """Return the positions in all minimal spans containing the phrase in order, with at most ``slop`` extra words."""

    def contains_phrase(start: int, end: int) -> bool:
        remaining = iter(words[start:end])
        return all(word in remaining for word in phrase)

    spans = [
        (start, start + len(phrase) + extra)
        for start in range(len(words))
        for extra in range(slop + 1)
    ]
    minimal_spans = [
        (start, end)
        for start, end in spans
        if contains_phrase(start, end)
        and not (contains_phrase(start + 1, end) or contains_phrase(start, end - 1))
    ]
    return {pos for start, end in minimal_spans for pos in range(start, end)}


def find_high_confidence_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in _HIGH_CONFIDENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    words = split_on_whitespace(ascii_lower(text))
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxhash.xxh64(
            " ".join(words[start : start + shingle_words]).encode(), seed=42
        ).intdigest()
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes: list, edges: list[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def remove_repeated_substrings(documents: list[tuple], window: int = 20) -> list[tuple]:
    """Return (doc ID, word count, removed word count, remaining words) for each document, in input order."""
    seen, rows = set(), []
    for doc_id, text in documents:
        words, removed = split_on_whitespace(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := " ".join(words[start : start + window])) in seen:
                removed |= set(range(start, start + window))
            seen.add(ngram)
        rows.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for pos, word in enumerate(words) if pos not in removed],
            )
        )
    return rows


def nearest(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    ids = sorted(set(vectors) - {query_id})
    candidates = np.array([vectors[vec_id] for vec_id in ids], float)
    query = np.array(vectors[query_id], float)
    scores = (candidates * query).sum(axis=1) / (
        np.sqrt((candidates**2).sum(axis=1)) * np.sqrt((query**2).sum())
    )
    return sorted(zip(ids, scores.tolist()), key=lambda pair: -pair[1])[:k]
