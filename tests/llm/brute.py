"""Plain Python versions of the corpus operators, for small tables."""

import re
from itertools import combinations

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def covered(text: str | None, items: list[tuple], window: int = 13) -> tuple[int, int, list[str]]:
    """Number of words, of words inside benchmark windows, and the items with such a window."""
    own = words(text)
    joined = [f" {w} " for w in own]
    places: dict[str, list[int]] = {}
    for k, w in enumerate(own):
        places.setdefault(w, []).append(k)
    hit, found = set(), set()
    for name, item in items:
        w = words(item)
        n = min(window, len(w))
        for start in range(len(w) - n + 1 if n else 0):
            for at in places.get(w[start], ()):
                if own[at : at + n] == w[start : start + n]:
                    hit.update(range(at, at + n))
                    found.add(str(name))
    return len(joined), len(hit), sorted(found)


def shingles(text: str | None, n: int = 4) -> frozenset:
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(w) < n:
        return frozenset([tuple(w)] if w else [])
    return frozenset(tuple(w[k : k + n]) for k in range(len(w) - n + 1))


def groups(texts: dict, n: int = 4, percent: int = 85) -> dict:
    """The smallest key that each key reaches by similar texts."""
    sets = {key: shingles(text, n) for key, text in texts.items()}
    root = {key: key for key in texts}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for a, b in combinations([key for key in sets if sets[key]], 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if 100 * small >= percent * large:
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (small + large - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {key: find(key) for key in texts}


def phrase_places(text: str | None, phrases: dict[str, str]) -> list[tuple[int, str]]:
    own, found = words(text), []
    for phrase, label in phrases.items():
        w = phrase.split()
        found += [(k, label) for k in range(len(own)) if own[k : k + len(w)] == w]
    return sorted(found)
