"""Near-duplicates, search and packing against brute force."""

import numpy as np
import pytest

from ledgerline.llm import embeddings, packing, search, simhash, tokens
from ledgerline.llm.components import connected_components


def smallest_reachable(near):
    """Smallest index reachable in a matrix of links."""
    root = np.arange(len(near))
    while True:
        new = np.array([min(root[i], root[row].min(initial=len(near)))
                        for i, row in enumerate(near)])
        if (new == root).all():
            return root
        root = new


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in rows} == (
        {i: 0 for i in range(41)} | {100 + i: 100 for i in range(50)})


@pytest.mark.parametrize("limit", [1000, 8])
def test_fingerprints_within_the_distance_are_linked(spark, monkeypatch, limit):
    """The small limit makes Spark descend the trie before tasks join it."""
    monkeypatch.setattr(simhash, "NODE_LIMIT", limit)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    near = [b ^ sum(np.uint64(1) << np.uint64(k) for k in rng.choice(64, n, replace=False))
            for b in base for n in (1, 2, 3)]
    codes = np.unique(np.concatenate([base, np.array(near, dtype=np.uint64),
                                      np.arange(64, dtype=np.uint64) * np.uint64(7)]))
    rows = [(i, int(c)) for i, c in enumerate(codes.view(np.int64))]
    links = simhash.link_fingerprints(spark.createDataFrame(rows, "id long, bits long"))
    found = {r.id: r.component for r in connected_components(links).collect()}
    wanted = smallest_reachable(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2)
    assert [found.get(i, i) for i in range(len(codes))] == wanted.tolist()


def test_documents_without_words_and_copies(spark, corpus):
    texts = ["a b c d", "A  b\tc d", None, "", " \n", "one", "cafÉ x"]
    folder = corpus(texts)
    rows = {r.doc_id: r for r in simhash.near_duplicates_job(spark, folder).collect()}
    assert [rows[i].component_id for i in range(7)] == [0, 0, 2, 2, 2, 5, 6]
    assert rows[2].fingerprint == "0" * 16
    docs = spark.read.parquet(folder + "/documents.parquet")
    kept = simhash.keep_one_of_each(spark, docs.union(docs), folder)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 5, 6]
    assert kept.columns == docs.columns


def vectors(rng):
    base = rng.standard_normal((300, 16))
    copies = base[:40].repeat(5, axis=0) + 0.1 * rng.standard_normal((200, 16))
    rows = [v.tolist() for v in np.vstack([base, copies, base[:10], np.zeros((1, 16))])]
    return rows + [None, [None] * 16, [float("nan")] * 16]


def test_search_equals_scoring_everything(spark):
    rows = [[int(10 * x) for x in v] for v in vectors(np.random.default_rng(5))[:-3]]
    rows[20] = rows[0]  # a tie
    found = search.top_scores(spark.createDataFrame(
        list(enumerate(rows)), "vec_id long, vector array<long>"), every=20).collect()
    table = np.array(rows)
    for query in range(0, len(rows), 20):
        scores = table @ table[query]
        best = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != query][:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert own == [(k + 1, i, scores[i]) for k, i in enumerate(best)]


def test_queries_get_only_blocks_that_can_matter(spark, monkeypatch):
    """Clusters lie apart, so a group of queries needs few blocks of other clusters."""
    for name, value in {"BLOCK": 16, "SHARD": 64, "SECTION": 128, "QUERIES": 8}.items():
        monkeypatch.setattr(search, name, value)
    rng = np.random.default_rng(11)
    centres = np.where(rng.random((8, 12)) < 0.5, -1000, 1000)
    table = centres[rng.integers(0, 8, 600)] + rng.integers(-40, 40, (600, 12))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)],
                                    "vec_id long, vector array<long>")
    blocks = search.vector_blocks(vectors, 12, 10, 10)
    groups = blocks.where("asked > 0").select("group").distinct().count()
    assert groups >= 60 // 24
    assert search.blocks_to_search(blocks, 12).count() < 0.6 * groups * blocks.count()
    found = search.top_scores(vectors, every=10).toPandas().sort_values(["query_id", "rank"])
    for query, rows in found.groupby("query_id"):
        scores = table @ table[query]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:10]
        assert rows["vec_id"].tolist() == best and rows["score"].tolist() == scores[best].tolist()
    assert found["query_id"].nunique() == 60


def test_search_of_embeddings_equals_scoring_every_usable_vector(spark, scratch):
    rng = np.random.default_rng(2)
    rows = [[float(x) for x in v] for v in rng.normal(size=(230, 6))]
    rows[3], rows[4], rows[100] = None, [0.5, None, 1.0, 0.0, 0.0, 0.0], [float("nan")] * 6
    rows[5], rows[7] = [float("inf")] + [0.0] * 5, rows[8]
    spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>"
                          ).write.parquet(f"{scratch}/embeddings.parquet")
    found = search.nearest_embeddings_job(spark, scratch).collect()
    usable = {i: np.floor(1024 * np.array(v, dtype=np.float32).astype(float)).astype(int)
              for i, v in enumerate(rows) if i not in (3, 4, 5, 100)}
    expected = []
    for query in (0, 200):
        scored = sorted((-int(v @ usable[query]), i) for i, v in usable.items() if i != query)
        expected += [(query, k + 1, i, -s) for k, (s, i) in enumerate(scored[:10])]
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("part", [512, 3])
def test_near_embeddings_are_found_and_none_else(spark, monkeypatch, part):
    monkeypatch.setattr(embeddings, "PART", part)
    rows = vectors(np.random.default_rng(7))
    found = {r.vec_id: r for r in embeddings.near_embeddings(spark.createDataFrame(
        list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows)
    table = np.array(rows[:-4])
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    links = np.array([found[i].n_links for i in range(len(table))])
    assert (links <= near).all() and links.sum() >= 0.9 * near.sum()
    for i in range(len(table), len(rows)):
        assert found[i].n_links == 0 and found[i].kept


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.near_embeddings(none).count() == 0
    assert search.top_scores(none.selectExpr(
        "vec_id", "cast(embedding as array<long>) vector"), every=1).count() == 0


def test_bucket_limits_have_the_least_padding():
    from itertools import combinations
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(rng.integers(1, 60, 10)), None
    counts = rng.integers(1, 30, len(lengths))

    def padded(limits):
        return sum(n * min(x for x in limits if x >= size) for size, n in zip(lengths, counts))
    for buckets in range(1, 5):
        best = min(padded([*some, lengths[-1]]) for k in range(buckets)
                   for some in combinations(lengths[:-1], k))
        assert padded(packing.bucket_lengths(lengths, counts, buckets)) == best


def test_every_token_is_packed_once_within_the_budget(spark, corpus):
    texts = ["w " * n for n in (0, 1, 5, 5, 5, 40, 95, 100)] + [None]
    docs = spark.read.parquet(corpus(texts) + "/documents.parquet")
    rows = packing.pack(docs, packing.token_count("text"), context=40, buckets=3,
                        batch_tokens=80).toPandas()
    assert rows.groupby("doc_id")["n_tokens"].sum().tolist() == [0, 1, 5, 5, 5, 40, 95, 100, 0]
    assert not rows.duplicated(["doc_id", "first_token"]).any()
    assert (rows["n_tokens"] <= rows["bucket"]).all()
    batches = rows.groupby("batch")["bucket"]
    assert (batches.sum() <= 80).all() and (batches.nunique() == 1).all()
    assert packing.pack(docs.limit(0), packing.token_count("text")).count() == 0


def test_packed_lengths_are_those_of_the_token_ids(spark, corpus):
    folder = corpus(["unbelievably long-winded " * 2000, "\u6f22\u5b57" * 2100, "", None])
    ids = tokens.token_digests_job(spark, folder).select("doc_id", "n_tokens").collect()
    packed = packing.packed_documents_job(spark, folder).groupBy("doc_id").sum("n_tokens").collect()
    assert dict(map(tuple, packed)) == dict(map(tuple, ids)) and max(ids, key=lambda r: r[1])[1] > 4200


@pytest.mark.parametrize("total", [10 ** 4, 10 ** 7, 10 ** 11])
def test_tables_find_pairs_at_the_least_cosine_that_they_never_saw(total):
    rng = np.random.default_rng(5)

    def units(n):
        rows = rng.standard_normal((n, 32))
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)
    tables = embeddings.learn_tables(units(4000), total, 0.9, 0.95)
    left, away = units(3000), units(3000)
    away -= (away * left).sum(axis=1, keepdims=True) * left
    right = 0.9 * left + np.sqrt(1 - 0.81) * away / np.linalg.norm(away, axis=1, keepdims=True)
    assert (tables.keys(left) == tables.keys(right)).any(axis=1).mean() >= 0.94


def test_tables_that_cannot_keep_their_promise_fail(monkeypatch):
    monkeypatch.setattr(embeddings, "ROTATIONS", 2)
    sample = np.random.default_rng(6).standard_normal((200, 8))
    with pytest.raises(ValueError, match="tables find"):
        embeddings.learn_tables(sample / np.linalg.norm(sample, axis=1, keepdims=True),
                                10 ** 12, 0.9, 0.99)
