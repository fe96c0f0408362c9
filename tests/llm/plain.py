"""In-memory reference implementations of conversation repair and the Merkle manifest."""

import hashlib
import heapq
import re
from collections import defaultdict

from cabflow.llm.turn_grammar import EditCosts


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def find_violations(rows: list[tuple[str, str]]) -> list[str | None]:
    """Return the first violation of each (role, text) pair, or None if it is valid."""
    violations, seen = [], set()
    for role, text in rows:
        non_space_chars = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_space_chars:
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(None if non_space_chars[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return violations


def min_cost_repair(
    rows: list[tuple[str, str]], costs: EditCosts = EditCosts()
) -> tuple:
    """Return the cost, edit script and repaired rows of the cheapest repair.

    Edit scripts are searched in order of cost, with ties broken lexicographically.
    """
    violations = find_violations(rows)
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, script, pos, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (pos, initials[-1:]) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((pos, initials[-1:]))
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, script, repaired
        edits = [
            ("I", costs.insert, 0, ((role, ""),)) for role in ("user", "assistant")
        ]
        if pos < len(rows):
            edits.append(("D", costs.delete, 1, ()))
        if pos < len(rows) and violations[pos] in (None, "truncated"):
            penalty = costs.truncated if violations[pos] else 0
            edits.append(("K", penalty, 1, (rows[pos],)))
            for role in ("user", "assistant"):
                edits.append(("R", costs.rerole + penalty, 1, ((role, rows[pos][1]),)))
        for op, op_cost, consumed, emitted in edits:
            heapq.heappush(
                heap, (cost + op_cost, script + op, pos + consumed, repaired + emitted)
            )


def repair_report(turns: list[tuple], expected_ids: list = ()) -> list[tuple]:
    """Compute the rows of ``Repairs.report`` from (conversation, turn, role, text) rows."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    report = []
    for conv_id, turn, *message in turns:
        role, text = (" " if value is None else value for value in message)
        conversations[conv_id].append((turn is not None, turn or 0, role, text))
    for conv_id, conv_turns in conversations.items():
        rows = [row[2:] for row in sorted(conv_turns)]
        turn_ids = {row[1] for row in conv_turns if row[0]}
        gaps = max(turn_ids) - min(turn_ids) + 1 - len(turn_ids) if turn_ids else 0
        counts = map(find_violations(rows).count, ("blank", "duplicate", "truncated"))
        illegal = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in zip(rows, rows[1:])
        )
        cost, script, repaired = min_cost_repair(rows)
        digest = sha256("\n".join(map(":".join, repaired)))
        report.append((conv_id, gaps, *counts, illegal, cost, script, digest))
    return report


def leaf_of(row: tuple) -> str:
    """Return the leaf hash of an (id, source, language, length, text) row."""
    return sha256(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root of the given leaf hashes and an inclusion proof for each leaf."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group, offset = divmod(leaf_index // span, fan_out)
            proof.append(
                ("".join(groups[group][:offset]), "".join(groups[group][offset + 1 :]))
            )
        nodes, span = [sha256(*group) for group in groups], span * fan_out
    return nodes[0], proofs


def build_manifest(rows: list[tuple], fan_out: int = 16) -> list[tuple]:
    """Return each row with its leaf hash, subroot, root and inclusion proof, in leaf order."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    ordered = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    groups = [[row for row in ordered if row[1] == source] for source in sources]
    trees = [build_merkle_tree(list(map(leaf_of, group)), fan_out) for group in groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def root_from_proof(leaf: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        leaf = sha256(left, leaf, right)
    return leaf
