"""Brute-force reference implementations that share no code with the corpus operators they verify."""

import re
from collections import Counter

import xxhash

WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sliding_windows(items, length):
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def deduplicate_word_spans(docs, window):
    """For each (doc_id, text), return the words not covered by an n-gram shared with a lower-ID document."""
    tokenized_docs = [
        tuple(WHITESPACE_TOKEN_PATTERN.findall(text or "")) for _, text in docs
    ]
    min_doc_ids = {}
    for (doc_id, _), words in zip(docs, tokenized_docs):
        for ngram in sliding_windows(words, window) if doc_id is not None else []:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    results = []
    for (doc_id, _), words in zip(docs, tokenized_docs):
        duplicate_mask = [False] * len(words)
        for start, ngram in enumerate(sliding_windows(words, window)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                duplicate_mask[start : start + window] = [True] * window
        results.append(
            [
                word
                for word, is_duplicate in zip(words, duplicate_mask)
                if not is_duplicate
            ]
        )
    return results


def deduplicate_byte_spans(docs, threshold):
    """For each (doc_id, text), return the bytes remaining after deduplication and the removed spans."""
    encoded_texts = [(text or "").encode() for _, text in docs]
    doc_ngrams = [
        sliding_windows(data, threshold) if doc_id is not None else []
        for (doc_id, _), data in zip(docs, encoded_texts)
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    results = []
    for data, ngrams in zip(encoded_texts, doc_ngrams):
        duplicate_mask = bytearray(len(data))
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                duplicate_mask[start : start + threshold] = b"\1" * threshold
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (remaining, [match.span() for match in re.finditer(b"\1+", duplicate_mask)])
        )
    return results


def compute_contamination(texts, items, window=13):
    """Return each text's word count, matched word count and matching IDs from the (item_id, text) ``items``."""
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = tuple(WORD_PATTERN.findall(ascii_lower(item_text)))
        for ngram in sliding_windows(words, min(window, len(words))) if words else []:
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for text in texts:
        words = tuple(WORD_PATTERN.findall(ascii_lower(text)))
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(words), len(matched_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def fingerprint(text):
    words = WHITESPACE_TOKEN_PATTERN.findall(ascii_lower(text))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def hamming_components(fingerprints, max_distance):
    """Return connected components of (node, fingerprint) pairs linked within Hamming distance ``max_distance``."""
    edges = [
        (a, b)
        for a, x in fingerprints
        for b, y in fingerprints
        if a < b and ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return components([node for node, _ in fingerprints], edges)


def trie_nodes(conversations):
    """Return each prefix's statistics and the IDs of conversations that end at it.

    ``conversations`` maps each conv_id to a tuple of (role, text) turns.
    """
    ids_by_prefix, children = {}, {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix.setdefault(turns[:depth], []).append(conv_id)
            children.setdefault(turns[:depth], set()).update(
                [turns[: depth + 1]] if depth < len(turns) else []
            )
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        terminal_ids = [conv_id for conv_id in ids if conversations[conv_id] == prefix]
        stats = (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            len(children[prefix]),
            sum(not children[node] for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
                for node in subtree
                if node
            ),
            len(terminal_ids),
            max(map(len, subtree)) - len(prefix),
        )
        nodes.append((stats, terminal_ids))
    return nodes


def is_one_edit_apart(left, right):
    longer, shorter = sorted((left, right), key=len, reverse=True)
    if len(longer) == len(shorter):
        return sum(a != b for a, b in zip(left, right)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def spelling_forms(counts, ratio=10):
    """Return (word, form, root, n, n_near, form_n) for each entry of {word: n} by comparing all word pairs."""
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]
