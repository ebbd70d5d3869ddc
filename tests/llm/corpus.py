"""Small test corpora. All texts, insults and personal data are synthetic."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from metaferry.sources.local import create_local_dataframe

SYLLABLES = {
    "north": "sk or ve la nd fj hu rt ik sa".split(),
    "south": "ció ma ri to be ña qui llo za de".split(),
    "east": "ны ко ра ст ви ло ще да жи пу".split(),
}
INSULTS = ["grobnik", "snurl", "blorthead", "yuckwit"]


def prose(seed: int, words: int = 80, language: str = "north") -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[n : n + 9]).capitalize() + "." for n in range(0, words, 9)
    )


def make_toxic_text(seed: int, num_insults: int, words: int = 80) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for insult in rng.choices(INSULTS, k=num_insults):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def junk(seed: int) -> str:
    words = prose(seed).split()
    low_quality_variants = [
        [f"{word}$$$" for word in words],
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words],
        words[1:2] * 120,
        [" ".join(words[:9]) + "\n"] * 12,
    ]
    return " ".join(low_quality_variants[seed % len(low_quality_variants)])


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(
            ["", f"x{rng.randrange(40)}", f"{words[index]} y{seed}"]
        )
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        return node if parent[node] == node else find_root(parent[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def build_shingle_sets(texts: list[str | None], words: int) -> list[set[tuple]]:
    def extract_shingles(text: str | None) -> set[tuple]:
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - words + 1, bool(tokens)))
        return {tuple(tokens[start : start + words]) for start in starts}

    return list(map(extract_shingles, texts))


def brute_force_jaccard_clusters(
    texts: list[str | None], words: int, threshold_pct: int
) -> list[tuple]:
    sets = build_shingle_sets(texts, words)
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    return [
        (n, len(sets[n]), root)
        for n, root in find_connected_components(range(len(sets)), edges).items()
    ]
