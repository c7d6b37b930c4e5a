"""Simple, unoptimized reference implementations of the corpus operators."""

import re
from collections import Counter

import numpy as np
import tiktoken
import xxhash

from fraudsift.llm.bpe_transducer import read_ranks
from fraudsift.llm.byte_bpe import SPLIT_PATTERN

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text_measures(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def simhash(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(ids, adjacency: np.ndarray) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, given an adjacency matrix."""
    component_ids = {}
    for root in np.argsort(ids):
        stack = [root]
        while stack:
            node = stack.pop()
            if ids[node] not in component_ids:
                component_ids[ids[node]] = ids[root]
                stack.extend(np.flatnonzero(adjacency[node]))
    return component_ids


def hamming_adjacency(fingerprints, max_distance: int) -> np.ndarray:
    bits = np.array(fingerprints, np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= max_distance


def cosine_adjacency(vectors, labels, min_cosine: float) -> np.ndarray:
    matrix = np.array(vectors, np.float32).astype(float)
    labels = np.array(labels)
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= min_cosine) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def load_tiktoken_encoding(rank_file) -> tiktoken.Encoding:
    ranks = read_ranks(rank_file)
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
