"""Reference implementation of the Merkle manifest."""

from collections import defaultdict
from hashlib import sha256


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    """Compute the leaf hash of an ``(id, source, language, length, text)`` row."""
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def build_merkle_tree(leaves, fan_out):
    """Return the Merkle root and an inclusion proof for each leaf."""
    level, indices, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(level) > 1:
        groups = [
            level[start : start + fan_out] for start in range(0, len(level), fan_out)
        ]
        for proof, (group_index, index) in zip(
            proofs, (divmod(index, fan_out) for index in indices)
        ):
            proof.append(
                (
                    index,
                    (*groups[group_index][:index], *groups[group_index][index + 1 :]),
                )
            )
        level, indices = [digest(group) for group in groups], [
            index // fan_out for index in indices
        ]
    return level[0], proofs


def reference_manifest(rows, fan_out=16):
    """Return each row with its position, leaf hash, subroot, root and inclusion proof."""
    sources = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], hash_leaf(row))
    ):
        sources[row[1]].append(row)
    groups = [
        sources[name]
        for name in sorted(
            sources, key=lambda name: (name is not None, (name or "").encode())
        )
    ]
    subtrees = [
        build_merkle_tree([hash_leaf(row) for row in group], fan_out)
        for group in groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (
            row,
            position,
            hash_leaf(row),
            subroot,
            root,
            (*proofs[position], *subroot_proof),
        )
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for position, row in enumerate(group)
    ]


def compute_root_from_proof(leaf, proof):
    for index, siblings in proof:
        leaf = digest([*siblings[:index], leaf, *siblings[index:]])
    return leaf
