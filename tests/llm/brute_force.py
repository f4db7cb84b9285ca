"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from itertools import combinations, groupby

import tiktoken

from dyadlake.llm.word_split import SPLIT_PATTERN


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def shingle_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1) if words}


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return component


def jaccard_edges(sets, percent):
    """Map each index pair that meets the `percent` threshold to its Jaccard similarity."""
    edges = {}
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
            overlap = len(a & b)
            if 100 * overlap >= percent * (len(a) + len(b) - overlap):
                edges[i, j] = overlap / (len(a) + len(b) - overlap)
    return edges


def jaccard_components(rows, n, percent):
    """Return `doc_id`, `n_shingles` and `component_id` for each (id, text) pair."""
    sets = [shingle_set(text, n) for _, text in rows]
    component = components(range(len(rows)), jaccard_edges(sets, percent))
    ids = [doc_id for doc_id, _ in rows]
    return [
        {
            "doc_id": ids[i],
            "n_shingles": len(sets[i]),
            "component_id": min(
                (ids[j] for j in component[i] if ids[j] is not None), default=None
            ),
        }
        for i in range(len(rows))
    ]


def find_repeated_spans(strings, length):
    """Return the maximal spans covered by repeated windows in each byte string."""
    counts = Counter(
        s[i : i + length] for s in strings for i in range(len(s) - length + 1)
    )
    spans = []
    for string in strings:
        covered, span_end = [], 0
        for i in range(len(string)):
            span_end = i + length if counts[string[i : i + length]] > 1 else span_end
            covered.append(i < span_end)
        runs = (
            list(run)
            for is_covered, run in groupby(range(len(string)), covered.__getitem__)
            if is_covered
        )
        spans.append([(run[0], run[-1] + 1) for run in runs])
    return spans


def remove_spans(string, spans):
    bounds = [0, *(bound for span in spans for bound in span), len(string)]
    return b"".join(string[a:b] for a, b in zip(bounds[::2], bounds[1::2]))


def greedy_piece_count(word, vocabulary):
    """Count WordPiece tokens using greedy longest-match-first; return 0 for an unknown word."""
    start = count = 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = (
            end
            for end in range(len(word), start, -1)
            if prefix + word[start:end] in vocabulary
        )
        start, count = next(ends, None), count + 1
        if start is None:
            return 0
    return count


def make_tiktoken_encoder(encoding):
    """Return a tiktoken encode function that uses the same merge ranks as `encoding`."""
    reference = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=encoding.ids, special_tokens={}
    )
    return reference.encode_ordinary


def phrase_counts(rows, max_words):
    """Count the n-grams in (language, text) pairs, keyed by language and word tuple."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for n in range(1, max_words + 1):
                ngrams = (tuple(words[i : i + n]) for i in range(len(words) - n + 1))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def collocations(rows, max_words=3, min_count=10, top=2000):
    """Return the top-ranked collocations per language from (language, text) pairs."""
    freq = phrase_counts(rows, max_words)
    totals = Counter()
    nested = set()
    scored = []
    candidates = [
        (lang, ngram)
        for (lang, ngram), count in freq.items()
        if len(ngram) > 1 and count >= min_count
    ]
    for (lang, ngram), count in freq.items():
        totals[lang] += count * (len(ngram) == 1)
    for lang, ngram in candidates:
        subphrases = {ngram[i:j] for i, j in combinations(range(len(ngram) + 1), 2)} - {
            ngram
        }
        nested |= {
            (lang, part)
            for part in subphrases
            if 100 * freq[lang, ngram] >= 50 * freq[lang, part]
        }
    for lang, ngram in set(candidates) - nested:
        count = freq[lang, ngram]
        splits = [
            (k, freq[lang, ngram[:k]], freq[lang, ngram[k:]])
            for k in range(1, len(ngram))
        ]
        score, _, left, right = min(
            (10**6 * count * count // (x * y), k, x, y) for k, x, y in splits
        )
        stats = {"a": count, "l": left, "r": right, "n": totals[lang], "score": score}
        scored.append({"lang": lang, "phrase": " ".join(ngram), **stats})
    scored.sort(
        key=lambda row: (row["lang"], -row["score"], -row["a"], row["phrase"].encode())
    )
    top_by_lang = (
        list(group)[:top] for _, group in groupby(scored, lambda row: row["lang"])
    )
    return [
        {**row, "rank": rank}
        for group in top_by_lang
        for rank, row in enumerate(group, start=1)
    ]
