"""Pure-Python reference implementation that builds the Merkle manifest of a small corpus level by level."""

import hashlib
from collections import defaultdict


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(document: tuple) -> str:
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in document
        )
    )


def build_reference_tree(nodes: list[str], fanout: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each leaf's inclusion proof (the left and right siblings at every level)."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // leaves_per_node
            start = node_index - node_index % fanout
            proof.append(
                [
                    "".join(nodes[start:node_index]),
                    "".join(nodes[node_index + 1 : start + fanout]),
                ]
            )
        nodes = [
            sha256("".join(nodes[start : start + fanout]))
            for start in range(0, len(nodes), fanout)
        ]
        leaves_per_node *= fanout
    return nodes[0], proofs


def build_reference_manifest(documents: list[tuple], fanout: int = 2) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, proof) rows for (doc_id, source, lang, n_chars, text) documents."""
    by_id = {
        document[0]: document
        for document in sorted(documents, key=leaf_of)
        if document[0] is not None
    }
    by_language = defaultdict(list)
    for _, document in sorted(by_id.items()):
        by_language[document[2]].append(document)
    languages = sorted(
        by_language,
        key=lambda language: (language is not None, (language or "").encode()),
    )
    subtrees = [
        build_reference_tree(list(map(leaf_of, by_language[language])), fanout)
        for language in languages
    ]
    root, top_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return sorted(
        (document[0], leaf_of(document), subroot, root, proof + top_proof)
        for language, (subroot, proofs), top_proof in zip(
            languages, subtrees, top_proofs
        )
        for document, proof in zip(by_language[language], proofs)
    )
