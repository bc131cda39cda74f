"""Plain Python versions of what the corpus operators compute."""

import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


def words(text):
    return WORDS.findall(lower(text or ""))


def shingles(text, width):
    w = words(text)
    if not w:
        return set()
    return {tuple(w[i:i + width]) for i in range(max(len(w) - width, 0) + 1)}


def components(texts, width, percent):
    """Least id reachable by links, comparing all pairs."""
    sets = {i: shingles(t, width) for i, t in texts.items()}
    label = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b]:
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    low, high = sorted((label[a], label[b]))
                    label = {i: low if x == high else x for i, x in label.items()}
    return label


def link_counts(texts, width, percent):
    """Number of other texts that each one links to, comparing all pairs."""
    sets = {i: shingles(t, width) for i, t in texts.items()}
    linked = lambda a, b: a and b and 100 * len(a & b) >= percent * len(a | b)
    return {i: sum(bool(linked(s, other)) for j, other in sets.items() if j != i) for i, s in sets.items()}
