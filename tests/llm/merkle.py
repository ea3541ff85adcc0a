"""Pure-Python reference implementation of a dataset's Merkle tree."""

import hashlib


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    """Return the leaf hash of a (doc_id, source, lang, n_chars, text) row."""
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_tree(nodes, fanout):
    """Return the root and each node's inclusion proof: its (left, right) siblings per level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, pos in zip(proofs, positions):
            group, offset = groups[pos // fanout], pos % fanout
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [digest(*group) for group in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def build_manifest_entries(rows, fanout=16):
    """Return (row, leaf hash, source subroot, root, inclusion proof) for each row."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], hash_leaf(row)))
    groups = [[row for row in rows if row[1] == source] for source in sources]
    subtrees = [
        build_tree([hash_leaf(row) for row in group], fanout) for group in groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (row, hash_leaf(row), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def compute_root_from_proof(node, proof):
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node
