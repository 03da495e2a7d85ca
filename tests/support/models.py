"""Naive reference implementations that favour clarity over speed."""

from collections import Counter, defaultdict
from itertools import combinations


def parse_record(text: str, delimiter: str) -> tuple[str, list[str]]:
    """Parse a delimited record into (status, cells). The status is 'ok', 'broken' or 'open' (unclosed quote)."""
    cells, cell, state = [], "", "start"
    for char in text + delimiter:
        if state == "quoted":
            state, cell = ("quote", cell) if char == '"' else (state, cell + char)
        elif char == delimiter:
            cells.append(cell.rstrip(" ") if state == "bare" else cell)
            cell, state = "", "start"
        elif char in "\r\n":
            return "broken", []
        elif char == '"' and state in ("start", "quote"):
            state, cell = "quoted", cell + '"' * (state == "quote")
        elif char == " " and state != "bare":
            state = "start" if state == "start" else "closed"
        elif state in ("start", "bare"):
            state, cell = "bare", cell + char
        else:
            return "broken", []
    return ("open", []) if state == "quoted" else ("ok", cells)


def split_file_records(text: str, delimiter: str) -> list[tuple[int, str]]:
    """Split file contents into (starting line number, record) pairs."""
    records, pending_lines = [], []
    lines = text.removesuffix("\n").split("\n")
    for line_number, line in enumerate(lines, start=1):
        pending_lines.append((line_number, line))
        record = "\n".join(line for _, line in pending_lines).removesuffix("\r")
        status, _ = parse_record(record, delimiter)
        if status == "open" and line_number < len(lines):
            continue
        records += (
            [(pending_lines[0][0], record)]
            if status == "ok"
            else [(n, x.removesuffix("\r")) for n, x in pending_lines]
        )
        pending_lines = []
    return records


def count_shared_groups(links: set[tuple]) -> Counter:
    """Count the groups shared by each pair of members, given (group, member) links."""
    members_by_group = defaultdict(list)
    for group, member in sorted(links):
        members_by_group[group].append(member)
    return Counter(
        pair
        for members in members_by_group.values()
        for pair in combinations(members, 2)
    )


def shortest_path_lengths(edges: list[tuple]) -> dict[tuple, int]:
    """Return the shortest path length in hops for every reachable (source, target) pair."""
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    distances = {}
    for source in list(successors):
        frontier, hops = successors[source], 1
        while frontier:
            distances |= {(source, target): hops for target in frontier}
            frontier = {
                successor
                for node in frontier
                for successor in successors[node]
                if (source, successor) not in distances
            }
            hops += 1
    return distances


def connected_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {}
    for source, target in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(source, {source}),
                component_by_node.setdefault(target, {target}),
            ),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in component_by_node.values()}.values()
    }


def page_rank(nodes: set, edges: set[tuple], iterations: int = 20) -> dict:
    out_degrees = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_degrees)) / len(nodes)
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degrees[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores
