"""Brute-force reference implementations of the algorithms that have no SQL equivalent."""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from functools import cache


def components(edges: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    groups = set()
    for edge in edges:
        overlapping = {group for group in groups if not group.isdisjoint(edge)}
        groups = groups - overlapping | {frozenset(edge).union(*overlapping)}
    return groups


def page_rank(
    nodes: Collection[int], weights: Mapping[tuple[int, int], int], iterations: int
) -> dict[int, float]:
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1.0)
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores


@cache
def contains(text: str, term: str) -> bool:
    """Return whether the wildcard pattern `term` matches at any position in `text`."""
    return any(_starts_with(text[start:], term) for start in range(len(text) + 1))


def _starts_with(text: str, term: str) -> bool:
    while term:
        if term[0] == "%":
            return contains(text, term[1:])
        if term[0] == "[":
            char_class, closing_bracket, rest = term[1:].partition("]")
            if not (
                text
                and closing_bracket
                and _matches_character_class(text[0], char_class)
            ):
                return False
        elif text and term[0] in ("_", text[0]):
            rest = term[1:]
        else:
            return False
        text, term = text[1:], rest
    return True


def _matches_character_class(character: str, char_class: str) -> bool:
    negated = char_class.startswith("^")
    char_class = char_class.removeprefix("^")
    if not char_class:
        return False
    matched = False
    while char_class:
        size = 3 if len(char_class) >= 3 and char_class[1] == "-" else 1
        matched |= char_class[0] <= character <= char_class[size - 1]
        char_class = char_class[size:]
    return matched != negated
