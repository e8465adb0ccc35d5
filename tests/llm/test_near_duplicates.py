import numpy as np
import pytest

from lossdev.llm import components, embedding_dedup, minhash_dedup
from lossdev.llm.components import connected_components
from tests.llm.conftest import WORDS, prose


def groups(n, links):
    low = list(range(n))
    for _ in range(n):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.mark.parametrize("part", [1_000_000, 20])
def test_components_of_paths_stars_and_loops(spark, monkeypatch, part):
    """Also when the links don't fit into one partition."""
    monkeypatch.setattr(components, "PART_LINKS", part)
    links = [(i, i + 1) for i in range(0, 30)] + [(40, i) for i in range(41, 60)] + [(70, 71), (71, 72), (72, 70), (80, 80)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = groups(90, links)
    assert found == {i: wanted[i] for i in {x for a, b in links if a != b for x in (a, b)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingle_set(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("block", [2_000, 12])
def test_document_groups_match_all_pairs(spark, docs, monkeypatch, block):
    """Also when groups are dealt into blocks."""
    monkeypatch.setattr(minhash_dedup, "BLOCK_ROWS", block)
    monkeypatch.setattr(minhash_dedup, "PIVOTS", 2)
    texts, random = [r["text"] for r in docs.collect()], np.random.default_rng(5)
    base = prose(77, 150).split()
    for _ in range(60):  # near copies, many of them right about the limit
        copy = list(base)
        for at in random.integers(0, 150, random.integers(1, 9)):
            copy[at] = WORDS[random.integers(len(WORDS))]
        texts.append(" ".join(copy))
    found = minhash_dedup.link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets = [shingle_set(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    wanted = groups(len(sets), links)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {i: (len(s), wanted[i], wanted[i] == i) for i, s in enumerate(sets)}


def test_no_task_holds_more_than_two_blocks_of_a_group_without_links(spark, monkeypatch):
    """Texts that share a long passage meet in large groups, but are too different to be linked."""
    monkeypatch.setattr(minhash_dedup, "BLOCK_ROWS", 20)
    monkeypatch.setattr(minhash_dedup, "PIVOTS", 2)
    group_links = minhash_dedup.group_links

    def bounded(*settings):
        run = group_links(*settings)

        def checked(rows):
            assert len(rows) <= 60, f"{len(rows)} rows in a task"  # two blocks, and what a hash deals unevenly
            return run(rows)

        return checked

    monkeypatch.setattr(minhash_dedup, "group_links", bounded)
    rows = [(i, f"{prose(500, 80)} {prose(i, 24)}") for i in range(300)]
    found = minhash_dedup.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 300 and all(r["kept"] for r in found)


def test_documents_with_null_ids_and_empty_tables(docs, none):
    rows = minhash_dedup.link_documents(docs).collect()
    assert len(rows) == docs.count()
    assert minhash_dedup.link_documents(none).count() == 0


@pytest.mark.parametrize("block", [2_000, 40])
def test_vector_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    random = np.random.default_rng(3)
    centre = random.standard_normal((12, 16))
    rows = [((centre[i % 12] + random.standard_normal(16) * 0.22).astype(np.float32).tolist(), i % 2) for i in range(300)]
    rows += [rows[0]] * 5 + [([x * 2 for x in rows[1][0]], rows[1][1])]
    odd = [(None, 1), ([], 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None] + [1.0] * 15, 1), (rows[0][0], None), (rows[0][0][:8], 0), ([float("inf")] * 16, 0)]
    table = [(i, v, k) for i, (v, k) in enumerate(rows + odd)]
    found = embedding_dedup.link_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")).collect()
    unit = np.array([v for v, _ in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([k for _, k in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(near), strict=True) if a != b]
    wanted = groups(len(table), links)
    count = [*(near.sum(axis=1) - 1), *[0] * len(odd)]
    assert len(links) > 500
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {i: (count[i], wanted[i], wanted[i] == i) for i in range(len(table))}
    assert embedding_dedup.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
