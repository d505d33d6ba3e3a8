"""Small test corpora and pure-Python reference implementations of the corpus operators."""

import random
import re
from collections.abc import Sequence
from itertools import combinations

import pyarrow.parquet as pq

# Synthetic test data: syllables for three invented languages.
SYLLABLES = {
    "ka": ["ka", "ri", "mo", "tu", "shi", "na", "ko"],
    "ol": ["ol", "und", "ärg", "sch", "ei", "ber", "öt"],
    "ру": ["ру", "ск", "ов", "да", "ни", "ть", "же"],
}


def random_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def brute_force_jaccard_pairs(
    sets_by_id: dict[int, set], threshold_pct: int
) -> set[tuple[int, int]]:
    pairs = combinations(sorted(sets_by_id.items()), 2)
    return {
        (a, b)
        for (a, x), (b, y) in pairs
        if x & y and 100 * len(x & y) >= threshold_pct * len(x | y)
    }


def component_labels(ids: Sequence[int], edges: set[tuple[int, int]]) -> dict[int, int]:
    labels = {id: id for id in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_duplicate_lines(texts: dict[int, str], min_chars: int) -> dict[int, set[int]]:
    """Find each document's duplicate line numbers by brute force.

    A run of lines is a duplicate if it occurred earlier and either contains a word or spans at least ``min_chars``.
    """
    seen = set()
    duplicates = {id: set() for id in texts}
    for id, text in sorted(texts.items()):
        lines = text.split("\n")
        for start, end in combinations(range(len(lines) + 1), 2):
            run = tuple(lines[start:end])
            if run in seen and (
                any(map(str.isalnum, "".join(run)))
                or sum(map(len, run)) + len(run) >= min_chars
            ):
                duplicates[id].update(range(start, end))
            seen.add(run)
    return duplicates


def remove_lines(text: str, line_numbers: set[int]) -> str:
    return "\n".join(
        line
        for number, line in enumerate(text.split("\n"))
        if number not in line_numbers
    )
