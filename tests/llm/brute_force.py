"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import combinations

from kerbwatch.llm.fingerprints import SpotSignatureSettings


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_text_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def compute_mix_targets(sizes, weights, max_repeats=3):
    """Allocate all tokens by weight, redistributing any excess over a source's cap."""
    targets = {}
    while remaining := sizes.keys() - targets.keys():
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in remaining
        )
        capped = {
            s: max_repeats * sizes[s]
            for s in remaining
            if weights[s] * scale > max_repeats * sizes[s]
        }
        targets |= capped or {source: weights[source] * scale for source in remaining}
    return targets


def sainte_lague(votes, total_seats):
    seats = dict.fromkeys(sorted(votes), 0)
    for _ in range(total_seats):
        seats[max(seats, key=lambda party: votes[party] / (2 * seats[party] + 1))] += 1
    return seats


def compute_tfidf_vectors(texts, shingle_size=5, smoothing=0.05):
    """Return the TF-IDF vector of word shingles for each distinct text."""
    term_freqs = {}
    for text in set(texts):
        words = split_words(text.lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        term_freqs[text] = Counter(tuple(words[i : i + shingle_size]) for i in starts)
    doc_freqs = Counter(shingle for tf in term_freqs.values() for shingle in tf)
    pseudocount = 1 + smoothing * len(term_freqs)

    def tfidf(shingle, count):
        idf_ratio = (pseudocount + len(term_freqs)) / (pseudocount + doc_freqs[shingle])
        return (1 + math.log(count)) * (1 + math.log(idf_ratio))

    return {
        text: {s: tfidf(s, n) for s, n in tf.items()} for text, tf in term_freqs.items()
    }


def weighted_jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_duplicate_clusters(texts, threshold=0.8):
    """Return the lowest index in each text's near-duplicate cluster, comparing all pairs."""
    vectors = compute_tfidf_vectors(texts)
    pairs = combinations(vectors, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if weighted_jaccard(vectors[a], vectors[b]) >= threshold
    ]
    components = find_connected_components(vectors, edges)
    return [min(map(texts.index, components[text])) for text in texts]


def extract_spot_signatures(text, settings=SpotSignatureSettings()):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    stopwords = {*settings.anchors, *settings.fillers}
    chain_length = settings.chain_length
    signatures = set()
    for i, word in enumerate(words):
        if word in settings.anchors:
            content_words = [token for token in words[i:] if token not in stopwords]
            if chain := content_words[settings.distance - 1 :: settings.distance][
                :chain_length
            ]:
                signatures.add((word, *chain))
    shingles = [
        tuple(words[i : i + chain_length + 1]) for i in range(max(len(words), 1))
    ]
    return {shingles[0], *(signatures or shingles)}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def is_luhn_valid(digits):
    values = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def find_strict_spans(text):
    """Return spans matching the four strict PII patterns, sorted by start, then pattern order."""

    def get_digits(value):
        return re.findall("[0-9]", value)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda v: all(int(octet) <= 255 for octet in v.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 14 <= len(get_digits(v)) <= 19 and is_luhn_valid(get_digits(v)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(get_digits(v)) <= 15),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
