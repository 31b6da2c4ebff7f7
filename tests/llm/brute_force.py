"""The slow and obvious versions that the operators are compared with."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from hashlib import sha256
from itertools import combinations, pairwise, permutations

import numpy as np


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    count: int, links: Iterable[tuple[int, int]]
) -> list[int]:
    """The least number that each of so many can reach."""
    parents = list(range(count))

    def root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parents[high] = low
    return [root(node) for node in range(count)]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lowered = split_words(
        re.sub("[A-Z]", lambda capital: capital[0].lower(), text or "")
    )
    return (
        {tuple(lowered[at : at + 5]) for at in range(max(len(lowered) - 4, 1))}
        if lowered
        else set()
    )


def find_near_duplicates(
    texts: Sequence[str | None],
) -> list[tuple[int, int, int, bool]]:
    """Each text's number, set size and component, and whether it is the first of that."""
    sets = list(map(shingles, texts))
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    links = [
        (a, b)
        for a, b, common in pairs
        if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common)
    ]
    return [
        (n, len(sets[n]), first, n == first)
        for n, first in enumerate(find_connected_components(len(sets), links))
    ]


def find_repeated_spans(
    texts: Sequence[str | None], window: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    seen = Counter(
        data[at : at + window]
        for data in encoded
        for at in range(len(data) - window + 1)
    )
    spans = []
    for data in encoded:
        covered = bytearray(len(data))
        for at in range(len(data) - window + 1):
            if seen[data[at : at + window]] > 1:
                covered[at : at + window] = b"\1" * window
        spans.append([run.span() for run in re.finditer(b"\1+", covered)])
    return spans


def build_adjacency_matrix(vectors: np.ndarray, min_cosine: float = 0.9) -> np.ndarray:
    exact = vectors.astype(np.float64)
    norms = np.linalg.norm(exact, axis=1)
    return (exact @ exact.T / np.outer(norms, norms) >= min_cosine) & ~np.eye(
        len(exact), dtype=bool
    )


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and words in repeated runs of three."""
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    starts = defaultdict(list)
    for at in range(len(tokens) - 2):
        starts[tuple(tokens[at : at + 3])].append(at)
    repeated = {
        at + step
        for places in starts.values()
        if len(places) > 1
        for at in places
        for step in range(3)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def compute_mixture_targets(
    sizes: Mapping, weights: Mapping, max_epochs: int = 3
) -> dict:
    """Share the total by weight, stop those above their limit, and share the rest again."""
    stopped = {}
    while True:
        others = [source for source in weights if source not in stopped]
        rest = sum(sizes.values()) - sum(stopped.values())
        shares = {
            source: rest * weights[source] / sum(weights[other] for other in others)
            for source in others
        }
        above = {
            source: max_epochs * sizes[source]
            for source in others
            if shares[source] > max_epochs * sizes[source]
        }
        if not above:
            return stopped | shares
        stopped |= above


def audit_filters(docs: Sequence[dict], labels: Sequence[dict]) -> list[tuple]:
    """Run the five audited filters over each language's documents, one after another, in every order."""

    def failures(doc: dict) -> set[str]:
        text = doc["text"] or ""
        tokens = split_words(doc["text"])
        verdicts = {
            "A": len(tokens) < 200,
            "B": 100 * len(set(tokens)) < 50 * len(tokens),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": any(
                None not in (other, doc["doc_id"]) and other < doc["doc_id"]
                for other in holders[text]
            ),
        }
        return {name for name, fails in verdicts.items() if fails}

    holders = defaultdict(list)
    parts = defaultdict(list)
    found = []
    for doc in docs:
        holders[doc["text"] or ""].append(doc["doc_id"])
    for doc in docs:
        parts[doc["lang"] or ""].append((doc["doc_id"], failures(doc)))
    marked = [
        {row["doc_id"] for row in labels if row[name] == 1} - {None}
        for name in ("quality", "toxic")
    ]
    for part, members in parts.items():
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in left if name in failed]
                left = [member for member in left if name not in member[1]]
                redundant = sum(name in failed for _, failed in members) - len(removed)
                unique = sum(failed == {name} for _, failed in members)
                lost = [sum(doc_id in ids for doc_id in removed) for ids in marked]
                steps.append(
                    (
                        name,
                        (
                            part,
                            order,
                            step,
                            len(left),
                            len(removed),
                            redundant,
                            unique,
                            *lost,
                        ),
                    )
                )
                shapley[name] += len(removed)
        found += [(*counts, shapley[name], name) for name, counts in steps]
    return sorted(found)


def find_turn_errors(said: Sequence[tuple[str, str]]) -> list[str | None]:
    def fault(place: int, text: str) -> str | None:
        if not split_words(text):
            return "blank"
        if said[place] in said[:place]:
            return "duplicate"
        return None if split_words(text)[-1][-1] in ".!?" else "truncated"

    return [fault(place, text) for place, (_, text) in enumerate(said)]


def find_min_cost_repair(said: Sequence[tuple[str, str]]) -> tuple[int, str, tuple]:
    """The cost, edits and resulting (role, text) rows, by extending the best plan for each last role, row by row."""

    def initials(plan: tuple) -> str:
        return "".join(role[:1] or "-" for role, _ in plan[2])

    def best(plans: list[tuple]) -> list[tuple]:
        viable = [
            plan
            for plan in sorted(plans, reverse=True)
            if re.fullmatch("s?(ua)*u?", initials(plan))
        ]
        return list({initials(plan)[-1:]: plan for plan in viable}.values())

    def with_insertions(plans: list[tuple]) -> list[tuple]:
        added = [
            [],
            ["user"],
            ["assistant"],
            ["user", "assistant"],
            ["assistant", "user"],
        ]
        return [
            (
                cost + 3 * len(roles),
                edits + "I" * len(roles),
                (*rows, *((role, "") for role in roles)),
            )
            for cost, edits, rows in plans
            for roles in added
        ]

    plans = [(0, "", ())]
    for (role, text), fault in zip(said, find_turn_errors(said)):
        extra, choices = 3 * (fault == "truncated"), [(4, "D", ())]
        if fault not in ("blank", "duplicate"):
            choices.append((extra, "K", ((role, text),)))
            choices += [
                (3 + extra, "R", ((other, text),)) for other in ("user", "assistant")
            ]
        plans = best(
            [
                tuple(a + b for a, b in zip(plan, edit))
                for plan in with_insertions(plans)
                for edit in choices
            ]
        )
    return min(
        plan
        for plan in with_insertions(plans)
        if re.fullmatch("(s?(ua)+)?", initials(plan))
    )


def build_repair_report(turns: Iterable[tuple[int | None, str, str]]) -> tuple:
    """One conversation's gaps, faults, illegal pairs, cost, edits and the digest of its repaired rows."""
    ordered = sorted(turns, key=lambda row: (row[0] is not None, row))
    numbers = {turn for turn, _, _ in ordered} - {None}
    said = [row[1:] for row in ordered]
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(
        one[:1] + other[:1] not in ("su", "ua", "au")
        for (one, _), (other, _) in pairwise(said)
    )
    cost, edits, repaired = find_min_cost_repair(said)
    digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        gaps,
        *map(find_turn_errors(said).count, ("blank", "duplicate", "truncated")),
        illegal,
        cost,
        edits,
        digest,
    )
