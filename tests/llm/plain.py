"""Pure Python reference implementations of the operators, written for clarity rather than speed."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations
from math import log10
from string import ascii_lowercase, ascii_uppercase


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def _extract_digits(match):
    return re.sub("[^0-9]", "", match[0])


def _is_luhn_valid(digits):
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: all(int(octet) <= 255 for octet in m[0].split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 14 <= len(_extract_digits(m)) <= 19
        and _is_luhn_valid(_extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 10 <= len(_extract_digits(m)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def spans(text, rules):
    matched_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(matched_spans, key=lambda span: span[1])


def text_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": len(tokens) < 50
        or 100 * len(repeated_indices) > 50 * len(tokens),
    }


def train_unigram_model(training_texts):
    counts = Counter(
        token for text in training_texts for token in [*words(lower(text)), None]
    )
    total = counts.total()

    def score(text):
        tokens = [*words(lower(text)), None]
        log_probability = sum(
            log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            log_probability,
        )

    return score


def shingles(text):
    tokens = words(lower(text))
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4)) if tokens
    )


def near_duplicate_groups(texts):
    """Return each document's shingle count and the minimum id in its connected component.

    Computes the Jaccard similarity of every pair that shares a shingle.
    """
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if groups[a] is not groups[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(
            sets[a] | sets[b]
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {doc_id: (len(sets[doc_id]), min(group)) for doc_id, group in groups.items()}
