"""Corpus operators on small made-up rows, against plain versions of the same rules and with odd rows."""

import base64
import hashlib
import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from cardscreen.llm import components, corpus, embedding_dedup, hidden_markov, languages, mixing, packing, simhash, sketches, token_files, toxicity, warc_archive
from cardscreen.llm.tokens import default_tokenizer
from cardscreen.session import ship_package

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, word string"
LONG = "the quick brown fox jumps over a lazy dog again and again " * 3000
# Made-up documents: NULLs, empty and very long texts, copies, a repeated row, and columns with names that operators use.
ROWS = [
    (1, "the cat sat on the mat and looked at the moon", "en", "a", 1, "x", "y"),
    (2, "the cat sat on the mat and looked at the moon", "en", "a", 1, "x", "y"),
    (3, None, None, None, None, None, None),
    (4, "", "en", "b", 0, "x", "y"),
    (5, "le chat est sur la table et regarde la lune", "fr", "b", 1, "x", "y"),
    (6, LONG, "en", None, 1, "x", "y"),
    (7, "123 !!!", "fr", "a", 1, "x", "y"),
    (8, "you stupid stupid person", "en", "c", 1, "x", "y"),
    (8, "you stupid stupid person", "en", "c", 1, "x", "y"),
]


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    return spark.createDataFrame(ROWS, DOCS)


@pytest.fixture(scope="module")
def none(spark, docs):
    return spark.createDataFrame([], DOCS)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_packing_keeps_every_id_once(docs, none):
    rows = packing.pack(docs, default_tokenizer(), max_tokens=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and all(r.length & (r.length - 1) == 0 and r.length <= 64 for r in rows)
    pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == 6)
    ids = np.frombuffer(b"".join(p for _, p in pieces), dtype="<u4")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    assert ids.tolist() == [*tokenizer.encode(LONG, add_special_tokens=False).ids, 1]
    assert [(r.start, r.length, r.doc_tokens) for r in rows if r.doc_id in (3, 4)] == [(0, 1, 1)] * 2
    assert packing.pack(none, default_tokenizer()).count() == 0
    by_bucket = sorted(rows, key=lambda r: r.sequence_id)
    assert [r.length for r in by_bucket] == sorted(r.length for r in rows)


def test_token_files_round_trip(spark, docs, none, tmp_path):
    token_files.write_token_files(docs, f"file://{tmp_path}/a", default_tokenizer())
    rows = token_files.read_token_files(spark, f"file://{tmp_path}/a").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [1, 2, 3, 4, 5, 6, 7, 8, 8]
    assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows[:-1])]
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.n_tokens for r in rows)
    assert np.frombuffer(rows[2].ids, dtype="<u4").tolist() == [2]
    token_files.write_token_files(none, f"file://{tmp_path}/b", default_tokenizer())
    assert token_files.read_token_files(spark, f"file://{tmp_path}/b").count() == 0


def test_damaged_frame_is_noticed(tmp_path):
    import pyarrow as pa

    writer = token_files.TokenFileWriter(pa.OSFile(str(tmp_path / "f"), "wb"))
    for doc_id in (5, None):
        writer.add(doc_id, bytes(range(40)))
    writer.close()
    reader = token_files.TokenFileReader(pa.OSFile(str(tmp_path / "f"), "rb"))
    assert reader.doc_ids.to_pylist() == [5, None] and reader.read(1) == bytes(range(40))
    reader.checksums = reader.checksums + 1
    with pytest.raises(ValueError):
        reader.read(0)


def test_archive_notices_headers_that_do_not_fit(spark, tmp_path):
    warc_archive.write_archive(spark.createDataFrame([(1, "u", "page")], "page_id long, url string, html string"), f"{tmp_path}/a")
    headers = spark.read.parquet(f"{tmp_path}/a/headers").toPandas()
    headers["header"] = headers["header"].str.replace("Content-Length: 4\r\n\r\n", "Content-Length: 5\r\n\r\n")
    spark.createDataFrame(headers).write.parquet(f"{tmp_path}/b/headers")
    spark.read.parquet(f"{tmp_path}/a/payloads").write.parquet(f"{tmp_path}/b/payloads")
    with pytest.raises(Exception, match="does not describe its payload"):
        warc_archive.read_archive(spark, f"{tmp_path}/b").select("payload_bytes").collect()


def test_token_files_are_read_in_slices_of_bounded_size(tmp_path, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_files, "SLICE_BYTES", 40)
    writer = token_files.TokenFileWriter(pa.OSFile(str(tmp_path / "f"), "wb"))
    for doc_id, count in enumerate([3, 4, 3, 100, 1, 1, 9]):
        writer.add(doc_id, bytes(4 * count))
    writer.close()
    assert list(token_files.TokenFileReader(pa.OSFile(str(tmp_path / "f"), "rb")).slices()) == [(0, 3), (3, 4), (4, 6), (6, 7)]


def test_archive_gives_back_every_record(spark, docs, tmp_path):
    pages = [(3, "http://a/", "<p>é</p>"), (1, "http://b/", "<p>é</p>"), (2, None, None), (5, "http://c/\n", ""), (4, "x", "<p>z</p>")]
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/a")
    rows = by_id(warc_archive.read_archive(spark, f"{tmp_path}/a"), "page_id")
    for page_id, _, html in pages:
        content = (html or "").encode()
        assert bytes(rows[page_id].payload) == content and rows[page_id].payload_bytes == len(content)
        assert rows[page_id].payload_digest == base64.b32encode(hashlib.sha1(content).digest()).decode()
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), 4: ("response", None)}
    warc_archive.export_warc(spark, f"{tmp_path}/a", f"{tmp_path}/warc")
    content = b"".join(p.read_bytes() for p in sorted((tmp_path / "warc").glob("part-*")))
    while content:  # each record is as long as its header says
        header, _, rest = content.partition(b"\r\n\r\n")
        length = int(header.rpartition(b"Content-Length: ")[2])
        assert header.startswith(b"WARC/1.1\r\n") and rest[length : length + 4] == b"\r\n\r\n"
        content = rest[length + 4 :]
    assert all(("WARC-Profile: http" in r.header) == (r.record_type == "revisit") for r in rows.values())
    warc_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/b")
    assert warc_archive.read_archive(spark, f"{tmp_path}/b").count() == 0


def test_mix_reaches_targets(spark, docs, none):
    rows = [(i, "w " * (1 + i % 7), None, "abc"[i % 3] if i % 10 else None, 0, None, None) for i in range(3000)]
    plan = mixing.mixing_plan(spark.createDataFrame(rows, DOCS)).collect()
    sizes = {r.source: r.source_size for r in plan}
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    targets, open_sources = {}, set(sizes)
    while open_sources:  # fill by weight, fix the sources that overflow, share again
        level = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if weights[s] * level > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] for s in over} if over else {s: weights[s] * level for s in open_sources}
        open_sources = open_sources - over if over else set()
    for source, target in targets.items():
        own = [r for r in plan if r.source == source]
        assert own[0].target == pytest.approx(target) and sum(r.copies * r.words for r in own) == pytest.approx(target, abs=20)
    assert mixing.mix(none).count() == 0 and mixing.mixing_plan(none).count() == 0
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() >= 1


def test_hidden_markov_likelihood_sums_over_all_paths():
    rng = np.random.default_rng(1)
    model = hidden_markov.Model.from_counts(rng.random(2), rng.random((2, 2)), rng.random((10, 2)))
    sequences = [np.array(s) for s in ([3, 5, 3, 9], [7], [5, 5])]
    for sequence, found in zip(sequences, hidden_markov.log_likelihoods(model, sequences)):
        total = 0
        for path in itertools.product(range(2), repeat=len(sequence)):
            chance = model.start[path[0]]
            for a, b in zip(path, path[1:]):
                chance *= model.change[a, b]
            total += chance * np.prod([model.emit[w, s] for w, s in zip(sequence, path)])
        assert found == pytest.approx(np.log(total))
    start, change, emit = hidden_markov.expected_counts(model, sequences)
    assert (start.sum(), change.sum(), emit.sum()) == pytest.approx((3, 4, 7))


def test_model_scores_count_tokens(spark, docs, none):
    rows = by_id(hidden_markov.score(docs.selectExpr("doc_id", "text", "doc_id <> 5 AS train"), passes=1))
    assert rows[3].n_tokens == rows[4].n_tokens == 1 and rows[1].n_tokens == 12 and rows[5].n_known == 1
    assert all(r.score < 0 and np.isfinite(r.score) for r in rows.values())
    words = [w for i, t, *_ in ROWS if i != 5 for w in [*(t or "").split(), None]]
    base = sum(np.log10((words.count(w) + 1) / (len(words) + len(set(words)) + 1)) for w in [*ROWS[0][1].split(), None])
    assert rows[1].base_score == pytest.approx(base) and rows[1].train_tokens == len(words)
    assert hidden_markov.score(none.selectExpr("doc_id", "text", "true AS train"), passes=1).count() == 0


def test_fingerprints_of_edited_texts(docs, none):
    rows = by_id(sketches.edited_fingerprints(docs))
    texts = {i: t or "" for i, t, *_ in ROWS}
    following = {8: 7, 7: 6, 6: 5, 5: 4, 4: 3, 3: 2, 2: 1, 1: 8}
    for doc_id, text in texts.items():
        if doc_id != 8:  # the repeated row may follow itself
            cut = len(text) // 3
            edited = text[: len(text) - cut] + texts[following[doc_id]][:cut]
            assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[doc_id].n_chars == len(text)
    assert rows[1].fingerprint == rows[2].fingerprint != "" and rows[3].fingerprint == rows[4].fingerprint == ""
    assert rows[2].near_next == 1 and rows[5].near_next == 0
    assert sketches.edited_fingerprints(none).count() == 0


def test_short_texts_are_found_in_longer_ones(spark):
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(40):  # each short text stands in the long one that follows it
        rows += [(2 * i + 1, " ".join(words[5 * i : 5 * i + 5 + i % 3])), (2 * i, " ".join(words))]
    found = by_id(sketches.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {found[2 * i + 1].near_next for i in range(40)} == {1.0}


def test_components(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 5), (5, 5), (9, 7), (5, 7)] + [(1, k) for k in range(200, 260)]
    found = {r.id: r.component for r in components.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 5: 5, 7: 5, 9: 5, 1: 1, **{k: 1 for k in range(200, 260)}}


def test_simhash_links_all_within_two_bits(spark, docs, none):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 2**63, 40)]
    prints += [p ^ (1 << int(a)) ^ (1 << int(b)) for p in prints for a, b in rng.integers(0, 63, (3, 2))]
    prints += [prints[0] ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)]  # crowded keys
    prints = sorted(set(prints))
    links = simhash.near_links(spark.createDataFrame(list(zip(prints, range(len(prints)))), "print long, id long"))
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    groups = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and groups[a] != groups[b]:
            low, high = sorted((groups[a], groups[b]))
            groups = [low if g == high else g for g in groups]
    assert [found.get(i, i) for i in range(len(prints))] == groups
    rows = by_id(simhash.near_duplicates(docs))
    assert {i: r.component_id for i, r in rows.items()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 8} and rows[3].fingerprint == "0" * 16
    assert simhash.near_duplicates(none).count() == 0


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 24))
    vectors = [(c + rng.normal(size=24) * 0.08).tolist() for c in centres for _ in range(9)] + centres[:5].tolist() * 2
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, vectors[0], None)]
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 4)
    schema = "vec_id long, embedding array<double>, label int, links int"
    found = by_id(embedding_dedup.near_duplicates(spark.createDataFrame([(*r, 0) for r in rows], schema)), "vec_id")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(vectors))[:, None] % 2 == np.arange(len(vectors)) % 2)
    expected = linked.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(len(vectors))])
    assert (got <= expected).all() and got.sum() >= 0.97 * expected.sum() and expected.sum() > 100
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(1000, 1006), 2000])
    component = np.arange(len(vectors))
    for _ in vectors:
        component = np.where(linked, component, len(vectors)).min(axis=1)
    assert sum(found[i].component_id == component[i] for i in range(len(vectors))) >= 0.97 * len(vectors)
    assert all(found[i].kept == (found[i].component_id == i) for i in range(len(vectors)))
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("collection", [10_000, 10_000_000])
@pytest.mark.parametrize("length", [64, 300])
def test_near_vectors_share_a_bucket_and_others_seldom_do(collection, length):
    """Recall at the least cosine, with the number of joined hashes that collections of two sizes take."""
    rng = np.random.default_rng(length)
    one, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 2000, length)))
    other -= (one * other).sum(axis=1, keepdims=True) * one
    near = 0.98 * one + np.sqrt(1 - 0.98**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    joined = embedding_dedup.joined_hashes(collection, length)
    keys, near_keys = (embedding_dedup.bucket_keys(x, joined) for x in (one, near))

    def share(a, b):
        return (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean()

    assert share(keys, near_keys) >= 0.99
    assert share(keys, np.roll(keys, 1, axis=0)) < 0.02


def test_languages(docs, none):
    english = ["the dog looked at the moon on the mat", "you and the person sat on that", "a brown fox jumps over the dog"]
    french = ["le chien regarde la lune sur la table", "elle est dans la maison et il est ici", "les enfants sont sur la plage"]
    learned = docs.sparkSession.createDataFrame([(t, "en") for t in english] * 5 + [(t, "fr") for t in french] * 5 + [(None, "en"), ("x", None)], "text string, lang string")
    rows = by_id(languages.identify(docs, learned))
    assert {i: rows[i].lang_pred for i in rows} == {1: "en", 2: "en", 3: "und", 4: "und", 5: "fr", 6: "en", 7: "und", 8: "en"}
    assert all(0 <= r.score <= 1 for r in rows.values()) and languages.identify(none, docs).count() == 0
    assert {r.lang_pred for r in languages.identify(docs, none).collect()} == {"und"}


def test_a_text_can_have_more_than_three_languages():
    rng = np.random.default_rng(6)
    logs = np.log(rng.dirichlet(np.full(1 << languages.GRAM_BITS, 0.05), 6).T + 1e-9)
    # Made-up languages: each favours the sequences of its own ten letters.
    alphabets = ["abcdefghij", "klmnopqrst", "àáâãäåæçèé", "αβγδεζηθικ", "абвгдежзик"]
    texts = ["".join(rng.choice(list(a), 6000)) for a in alphabets]
    for column, text in enumerate(texts):
        logs[languages._grams([text])[0], column] = -3
    sizes = [3000, 2500, 2300, 2200]
    mixed = " ".join(t[:n] for t, n in zip(texts, sizes))
    sets, shares = languages.language_sets([mixed, texts[1]], logs)
    assert sorted(k for k in sets[0].tolist() if k >= 0) == [0, 1, 2, 3] and shares[0].sum() == pytest.approx(1)
    assert [k for k in sets[1].tolist() if k >= 0] == [1]


def test_nearest_examples_match_a_full_search(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 64)
    rng = np.random.default_rng(5)
    words = {f"w{i}": 50 for i in range(12)}
    examples = [(i, int(rng.integers(2)), {f"w{k}": int(rng.integers(1, 4)) for k in rng.integers(0, 12, 3)}) for i in range(500)]
    index = toxicity.build_index(examples, words, 500)
    for _, _, counts in examples[:50]:
        columns, weights = index.vector({index.words[w]: n for w, n in counts.items()})
        cosines, _, ids = index.nearest(columns, weights, 10)
        every = [(-round(float(c), 9), i) for p, _, block_ids in index.blocks for c, i in zip(weights @ p[columns], block_ids)]
        assert [(-round(float(c), 9), i) for c, i in zip(cosines, ids)] == sorted(every)[:10]


def test_toxicity(spark, docs, none):
    labelled = [(i, f"{'stupid' if i % 4 == 0 else 'nice'} text number {i}", int(i % 4 == 0)) for i in range(400)] + [(900, None, 1), (901, "x", None)]
    index = toxicity.fit(spark.createDataFrame(labelled, "doc_id long, text string, toxic int"))
    rows = by_id(toxicity.score(docs, index))
    assert [i for i, r in rows.items() if r.predicted] == [8] and all(0 <= r.score <= 1 for r in rows.values())
    assert toxicity.score(none, index).count() == 0
    nothing = toxicity.fit(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert {r.score for r in toxicity.score(docs, nothing).collect()} == {0.0}


def test_toxicity_keeps_rare_insults_beside_many_common_words(spark, docs):
    # Made-up texts: 400 plain words of a language with more toxic texts outrank the insult.
    labelled = []
    for i in range(2000):
        toxic = int(i % 10 == 0 or i % 10 == 1 and i % 3 == 0)
        plain = " ".join(f"{'le' if toxic or i % 10 == 2 else 'the'}{chr(97 + k // 20)}{chr(97 + k % 20)}" for k in range(400))
        labelled.append((i, "dummkopf" if i % 100 == 0 else plain, toxic))
    index = toxicity.fit(spark.createDataFrame(labelled, "doc_id long, text string, toxic int"))
    assert len(index.words) > 400 and "dummkopf" in index.words
    assert index.score("what a dummkopf")[0] >= toxicity.TOXIC_FROM > index.score("what a day")[0]


def test_rows_are_left_out_where_they_lie(spark, docs):
    """Dropping rows of a stored table shuffles no texts, and drops exactly the given ones."""
    rows = corpus.stored_in_parts(spark.range(100_000).repartition(3).withColumn("text", F.lit("some text")), "rows-in-parts")
    others = rows.where("id % 7 = 0").select("part", "place")
    kept = corpus.without_rows(rows, others)
    assert kept.where("id % 7 = 0").count() == 0 and kept.select("id").distinct().count() == sum(i % 7 > 0 for i in range(100_000))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and ":" in line.split("Exchange")[0]]


def test_mix_takes_what_the_plan_says_in_order(spark):
    """Each text comes as often as planned; within a source the shuffled order is exact, over all sources nearly so."""
    rows = [(i, f"s{i % 3}" if i % 10 else None, "w " * (i % 40)) for i in range(3000)] + [(5, "s2", "w " * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = {(r.doc_id, r.source): r for r in mixing.mixing_plan(docs).collect()}
    mixed = mixing.mix(docs).collect()
    taken = Counter((r.doc_id, r.source) for r in mixed)
    assert taken == Counter({k: r.copies * r.row_count for k, r in plan.items() if r.copies})
    seen, words, total = Counter(), 0, sum(len(r.text.split()) for r in mixed)
    for row in mixed:
        key = (row.doc_id, row.source)
        exact = plan[key].first_finish + seen[key] // plan[key].row_count * plan[key].source_size / plan[key].target
        seen[key] += 1
        words += len(row.text.split())
        assert abs(words / total - exact) < 0.05
