"""Brute-force reference implementations of the corpus operators."""

import re
import struct
import zlib
from itertools import combinations, groupby

import numpy as np
from tokenizers import Tokenizer


def split_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def removed_spans(is_removed):
    runs = [
        list(offsets)
        for removed, offsets in groupby(range(len(is_removed)), is_removed.__getitem__)
        if removed
    ]
    return [(offsets[0], offsets[-1] + 1) for offsets in runs]


def without_repeated_strings(rows, min_length):
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    first_doc_ids, results = {}, []
    for doc_id, data in sorted(texts):
        is_removed = [False] * len(data)
        for start in range(len(data) - min_length + 1):
            if (
                first_doc_ids.setdefault(data[start : start + min_length], doc_id)
                < doc_id
            ):
                is_removed[start : start + min_length] = [True] * min_length
        deduped_bytes = bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )
        results.append((doc_id, len(data), removed_spans(is_removed), deduped_bytes))
    return sorted(results)


def remove_repeated_lines(rows, min_length=10):
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        lines = text.split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        keep_mask = [
            len(key) < min_length or first_doc_ids.setdefault(key, doc_id) == doc_id
            for key in keys
        ]
        deduped_text = "\n".join(line for line, keep in zip(lines, keep_mask) if keep)
        results.append((doc_id, len(lines), keep_mask.count(False), deduped_text))
    return sorted(results)


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def shingle_groups(rows, shingle_size, min_jaccard_pct):
    shingle_sets = []
    for doc_id, text in rows:
        words = split_words(text)
        if doc_id is not None:
            starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
            shingle_sets.append(
                (
                    doc_id,
                    {tuple(words[start : start + shingle_size]) for start in starts},
                )
            )
    overlaps = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
    )
    edges = [
        (i, j)
        for i, j, shared, total in overlaps
        if shared and 100 * shared >= min_jaccard_pct * (total - shared)
    ]
    component_ids = components([doc_id for doc_id, _ in shingle_sets], edges)
    return sorted(
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def normalize_vector(vector):
    values = np.array(
        [np.nan if value is None else value for value in vector or []], float
    )
    if not np.isfinite(values).all() or not values.any():
        return None
    values /= np.abs(values).max()
    return values / np.linalg.norm(values)


def cosine_groups(rows, min_cosine):
    valid_rows = [
        (vec_id, (label, len(vector or [])), normalize_vector(vector))
        for vec_id, vector, label in rows
    ]
    valid_rows = [
        row for row in valid_rows if row[1][0] is not None and row[2] is not None
    ]
    edges = [
        (i, j)
        for (i, key_a, a), (j, key_b, b) in combinations(valid_rows, 2)
        if key_a == key_b and a @ b >= min_cosine
    ]
    component_ids = components([row[0] for row in rows], edges)
    endpoints = np.array(edges).ravel()
    return sorted(
        (
            vec_id,
            int((endpoints == vec_id).sum()),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in component_ids
    )


def cosines_by_query(rows, query_ids):
    """Return the cosine similarity between each valid query vector and each of its candidates."""
    unit_vecs = {
        vec_id: vec
        for vec_id, vector in rows
        if (vec := normalize_vector(vector)) is not None
    }
    return {
        query_id: {
            vec_id: unit_vecs[query_id] @ vec
            for vec_id, vec in unit_vecs.items()
            if vec_id != query_id and len(vec) == dim
        }
        for query_id, dim in (
            (query_id, len(unit_vecs[query_id]))
            for query_id in query_ids
            if query_id in unit_vecs
        )
    }


def top_k_neighbours(similarities, k):
    return sorted(
        similarities, key=lambda vec_id: (-round(similarities[vec_id], 12), vec_id)
    )[:k]


def token_ids(tokenizer_path, texts, eos_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
