"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kiln.llm import chat_format, collision_search, metric_tree, packing, ppm, queries, simhash, source_mixing, suffix_dedup, toxicity, url_filter

DOCS = "doc_id long, text string, source string, extra string"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice("stone river cloud maple ember frost haven quiet north amber delta plume".split(), n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, near copies, a shared passage, and null, empty, blank, periodic and long texts."""
    shared = prose(1, 60)
    texts = [prose(2, 300), prose(2, 300), prose(2, 300) + " end", shared + " " + prose(3, 50), prose(4, 40) + shared + "é", None, "", " \n\t", "é" * 500, "ab " * 400, prose(5, 9000), "one two", "One  TWO\n"]
    rows = [(i, t, [None, "a", "b"][i % 3], "x") for i, t in enumerate(texts)] + [(0, texts[0], None, "x")]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_repeated_strings_equal_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(b[i : i + 200] for _, b in rows for i in range(len(b) - 199))
    for r in suffix_dedup.remove_repeats(docs).collect():
        data = (r.text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 199):
            if seen[data[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        assert (r.kept, r.n_bytes, r.n_removed) == (kept, len(data), int(gone.sum())), r.doc_id
        assert r.n_spans == int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert r.extra == "x"


def test_common_passages_are_shared_among_tasks(spark, docs, monkeypatch):
    """A made-up passage between other words in every document: no task sorts more than `bucket_size` suffixes of one anchor."""
    passage = prose(30, 90)
    more = spark.createDataFrame([(100 + i, f"{prose(100 + i, 20 + i)} {passage} {prose(200 + i, 30)}") for i in range(40)], "doc_id long, text string")
    table = docs.select("doc_id", "text").where("doc_id <> 0").unionAll(more).cache()

    def covered(spans):
        return {(r.doc_id, i) for r in spans.collect() for i in range(r.start, r.end)}

    sorted_only = covered(suffix_dedup.repeated_spans(table))
    _, _, common = suffix_dedup._repeated_filter(table, 200, 10)
    assert len(common) > 0
    assert covered(suffix_dedup.repeated_spans(table, bucket_size=10)) == sorted_only
    counted = covered(suffix_dedup._counted_spans(table, common, 200))
    assert {doc_id for doc_id, _ in counted} >= set(range(100, 140))
    monkeypatch.setattr(suffix_dedup, "_counted_spans", lambda docs, keys, length: docs.sparkSession.createDataFrame([], "doc_id long, start long, end long"))
    assert covered(suffix_dedup.repeated_spans(table, bucket_size=10)) < sorted_only


def test_merge_keeps_order_and_prefixes():
    runs = [sorted(prose(i * 100 + j, 3).encode() for j in range(20)) for i in range(5)] + [[]]
    encoded = [[(suffix_dedup.common_prefix(r[i - 1] if i else b"", s), s, None) for i, s in enumerate(r)] for r in runs]
    merged = list(suffix_dedup.merge_runs([iter(r) for r in encoded]))
    assert [s for _, s, _ in merged] == sorted(s for r in runs for s in r)
    assert all(k == suffix_dedup.common_prefix(a[1], b[1]) for a, b in zip(merged, merged[1:], strict=False) for k in [b[0]])


def test_masks_cover_all_positions_within_the_radius():
    masks = simhash.covering_masks(3)
    rng = np.random.default_rng(0)
    for _ in range(3000):
        differ = sum(1 << int(p) for p in rng.choice(64, 3, replace=False))
        assert any(m & differ == 0 for m in masks)


def test_near_duplicates_equal_brute_force(spark, docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {r.doc_id: simhash.fingerprint((r.text or "").encode()) for r in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in found.items()} == group
    assert found[0].component_id == found[1].component_id == 0
    assert found[5].fingerprint == found[6].fingerprint == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in simhash.components(links).collect()} == {(i, 0) for i in range(1, 41)}


def test_packing_restores_all_ids(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length & (p.length - 1) == 0 and p.length <= 1024 for p in pieces)
    odd = {r.doc_id: r.text or "" for r in docs.collect()}
    for doc_id, text in odd.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: (p.start, p.sequence_id))
        own = own[:: 2 if doc_id == 0 else 1]  # document 0 is there twice
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("text", ["a  b", " a b ", "a \n b", "x\u00a0 y z", "  ", "it's 12 o'clock,  ok", "\t a", "one. two, x.\nY a.\n\nb 3. ... é.\nz, .\n. a\n", "\na", "a.\n b"])
def test_words_are_tokenised_as_in_the_whole_text(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    starts = packing._Ids(tokenizer, "")
    ids = packing.encode(text, starts, packing._Ids(tokenizer, " ", starts))
    assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_mix_meets_targets(spark):
    rows = [(i, int(5 + i % 97), "abcde"[min(4, i % 12)] if i % 5 else None) for i in range(6000)]
    sized = spark.createDataFrame(rows, "doc_id long, size long, source string")
    mix = queries.fit_source_mix(sized)
    out = source_mixing.with_copies(sized, mix)
    assert out.where("copies < 0 or copies > 3").count() == 0
    sources = out.groupBy("source").agg(F.max("target").alias("target"), F.max("source_size").alias("size"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert sum(s.target for s in sources) == pytest.approx(sum(s.size for s in sources))
    for s in sources:
        assert s.taken == pytest.approx(s.target, rel=0.01)
    assert out.exceptAll(source_mixing.with_copies(sized, queries.fit_source_mix(sized))).count() == 0


def test_targets_stop_at_three_times_the_size(spark):
    sources = spark.createDataFrame([("a", 900, 1.0), ("b", 10, 2.0), (None, 90, 3.0), ("z", 0, 1.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in source_mixing.share_targets(sources).collect()}
    assert targets == {"a": pytest.approx(700), "b": 30, None: 270, "z": 0}


def vectors_with_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(rng.normal(size=(400, 16)))]
    rows += [(400, rows[20][1], "x"), (401, None, "x"), (402, [None] * 16, "x"), (403, [float("nan")] * 16, "x"), (404, [0.0] * 16, "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string"), [r for r in rows if r[0] <= 400]


def brute(rows, step, k, value):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=np.float32).astype(float)
    out = {}
    for i in np.flatnonzero(ids % step == 0):
        scores = value(x) @ value(x)[i]
        scores[i] = -np.inf
        out[int(ids[i])] = [int(ids[j]) for j in np.lexsort((ids, -scores))[:k]]
    return out


def test_metric_tree_is_exact(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "PAGE", 16)
    table, rows = vectors_with_odd_rows(spark)
    rows = [*rows, (404, [0.0] * 16, "x")]
    found = metric_tree.top_by_inner_product(table, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect()
    want = brute(rows, 50, 5, lambda x: np.floor(256 * x))
    assert [(r.query_id, r.vec_id) for r in found] == [(q, v) for q in sorted(want) for v in want[q]]
    x = np.floor(256 * np.array([r[1] for r in rows]))
    tree = metric_tree.MetricTree(x)
    assert tree.root.below is not None
    assert [row for _, row in tree.top(x[7], 3, range(7, 8))] == np.lexsort((np.arange(len(x)), -np.where(np.arange(len(x)) == 7, -np.inf, x @ x[7])))[:3].tolist()


def test_collision_search_recall(spark):
    table, rows = vectors_with_odd_rows(spark)
    found = collision_search.nearest_by_inner_product(table, F.col("vec_id") % 20 == 0, 20).collect()
    want = brute(rows, 20, 20, lambda x: x)
    hits = sum(r.vec_id in want[r.query_id] for r in found)
    assert len(found) == 20 * len(want)
    assert hits >= 0.9 * len(found)
    assert collision_search.nearest_by_inner_product(table.limit(0), F.lit(True), 3).count() == 0


def test_probabilities_add_up_to_one():
    codes = ppm.strings_at([b"abracadabra abra\n", b"abc cab\n"] * 3 + [b"zq\n"], 5)
    for least in (1, 3):
        levels = []
        for k in range(6):
            keys, n = np.unique(codes & ppm._low_bytes(k + 1), return_counts=True)
            levels.append((keys[n >= least], n[n >= least].astype(float)))
        model = ppm.PartialMatching(levels, len(codes))
        for context in (b"abrac", b"xxabr", b"zzzzz", b"\n\n\n\nc"):
            after = np.arange(256) | int.from_bytes(context) << 8
            assert (10 ** model.log_probabilities(after)).sum() == pytest.approx(1)


def test_language_model_scores(docs):
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    learnt = Counter(w for r in docs.where(F.col("doc_id") % 4 != 0).collect() for w in tokens[r.doc_id])
    total = sum(learnt.values())
    for capacity in (ppm.CAPACITY, 8):
        for r in ppm.score_texts(docs, F.col("doc_id") % 4 != 0, capacity).collect():
            base = sum(math.log10((learnt[w] + 0.1) / (total + 0.1 * (len(learnt) + 1))) for w in tokens[r.doc_id])
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(w in learnt for w in tokens[r.doc_id]), total)
            assert r.base_score == pytest.approx(base)
            assert -math.inf < r.score < 0


def test_rare_strings_count_in_full(docs):
    """Scores don't depend on which strings the tasks hold, and equal those of one trie of all strings."""
    texts = {r.doc_id: b" ".join(ppm.words_of(r.text)) + b"\n" for r in docs.collect()}
    learnt = ppm.strings_at([texts[r.doc_id] for r in docs.where("doc_id % 4 <> 0").collect()], ppm.ORDER)
    levels = [np.unique(learnt & ppm._low_bytes(k + 1), return_counts=True) for k in range(ppm.ORDER + 1)]
    whole = ppm.PartialMatching([(keys, n.astype(float)) for keys, n in levels], len(learnt))
    for capacity in (ppm.CAPACITY, 100):
        for r in ppm.score_texts(docs, F.col("doc_id") % 4 != 0, capacity).collect():
            assert r.score == pytest.approx(whole.log_probabilities(ppm.strings_at([texts[r.doc_id]], ppm.ORDER)).sum()), r.doc_id


def test_toxic_pairs_are_learnt(spark):
    """Made-up labels: only `grok` together with `zorp` is toxic, which no sum of single weights can say."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(1200):
        extra = [w for w, on in zip(["grok", "zorp"], [i % 2, i // 2 % 2], strict=True) if on]
        rows.append((i, " ".join([*rng.permutation(prose(i, 12).split() + extra)]), int(len(extra) == 2)))
    table = spark.createDataFrame([*rows, (5000, None, None), (5001, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic").where("doc_id % 5 <> 0"))
    scored = table.withColumn("score", toxicity.toxicity_score(model, F.col("text"), spark)).where("doc_id % 5 = 0").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in scored]) > 0.97
    empty = toxicity.fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic").limit(0))
    assert empty.score(toxicity.term_buckets("grok zorp")) == pytest.approx(0.25)


def test_runs_of_letters_are_split():
    counts = {"free": 50, "bets": 20, "freeb": 1, "the": 900}
    run = "freebetsxq"
    known = {(i, len(w)): n for w, n in counts.items() for i in range(len(run)) if run.startswith(w, i)}
    assert url_filter.best_split(run, known, 1000) == ["free", "bets", "xq"]


def test_url_verdicts(spark):
    """Made-up urls."""
    urls = ["http://a.NET/x", "http://a.example.net/en/1", "https://example.com/de/", "http://b.org/fr/1", "http://net?x", "no url", None, "x://casino-win.example.com/1?a://b", "x://garden.example.com/1", ""]
    urls += [f"x://garden{i % 3}.example.com/en/{i}" for i in range(30)] + [f"x://casino-win.example.com/{i}" for i in range(5)] + ["x://casinowin.example.com/"]
    pages = spark.createDataFrame([(i, u, "<p>garden win</p>", 1) for i, u in enumerate(urls)], "page_id long, url string, html string, score int")
    out = {r.page_id: r for r in url_filter.judge_urls(pages, queries.URL_RULES).collect()}
    assert [(out[i].rule, out[i].verdict) for i in range(4)] == [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    assert (out[4].host, out[4].path, out[4].rule) == ("net", "", None)
    assert [(out[i].host, out[i].path, out[i].verdict) for i in (5, 6, 9)] == [("", "", "allow")] * 3
    assert (out[7].path, out[7].verdict, out[8].verdict, out[len(urls) - 1].verdict) == ("/1", "block", "allow", "block")
    assert len(out) == len(urls)


def test_conversations_come_back(spark):
    """Made-up chat turns, some of which look like the marks of the template."""
    odd = ["</turn>", r"<\/turn> \\", "<turn>x<text>", "<\\\\text>", "", None, "é\n</turn", "<</turn>>"]
    rows = [(c, t, ["user", "assistant"][t % 2], text) for c in (1, 2) for t, text in enumerate(odd)] + [(2, None, None, "last")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    said = chat_format.read_conversations(chat_format.format_conversations(queries.turn_records(table))).collect()
    for r in said:
        want = [(role or "", text or "", role == "assistant") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == want
        assert r.formatted.count("</turn>") == len(want)
    digests = queries.conversation_digests(table).where("conv_id = 1").first()
    assert digests.loss_sha256 == hashlib.sha256("".join(x or "" for x in odd[1::2]).encode()).hexdigest()


def test_layouts_give_the_same_turns(spark):
    """One made-up exchange in five layouts."""
    records = ['{"messages": [{"role": "user", "content": "hi"}, {"content": "yo", "role": "assistant"}]}', '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}', '{"prompt": "hi", "completion": "yo"}', '{"output": "yo", "instruction": "hi"}', '{"instruction": "hi", "input": "", "output": "yo"}']
    table = spark.createDataFrame(list(enumerate(records)), "conv_id long, json string")
    table = table.select("conv_id", F.lit(0).alias("turn"), F.parse_json("json").alias("record"))
    assert len({r.formatted for r in chat_format.format_conversations(table).collect()}) == 1
    unknown = table.withColumn("record", F.parse_json(F.lit('{"question": "hi"}')))
    with pytest.raises(Exception, match="no layout"):
        chat_format.format_conversations(unknown).collect()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, path).count() == 0
    assert ppm.score_texts(none, F.lit(True)).count() == 0
    sized = none.select("doc_id", "source", source_mixing.n_words(F.col("text")).alias("size"))
    assert source_mixing.with_copies(sized, queries.fit_source_mix(sized)).count() == 0


def test_held_out_part_is_a_hash_of_the_id(spark):
    rows = spark.range(50).toDF("doc_id").withColumn("out", queries.held_out(5)).collect()
    assert all(r.out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)


def test_pipeline_keeps_one_of_equal_documents(spark, tmp_path):
    """Made-up texts: repeated rows, copies without an id, and two documents that share an id."""
    a, b, c, d = (prose(i, 80) for i in range(20, 24))
    rows = [(1, a), (1, a), (None, a), (2, b), (None, c), (None, c), (2, d), (None, b + " " + prose(24, 300))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, str(tmp_path))
        left.write.parquet(f"{tmp_path}/{name}")
        left = spark.read.parquet(f"{tmp_path}/{name}")
    found = {(r.doc_id, r.text) for r in left.collect()}
    assert left.count() == 5
    assert {(1, a), (None, c), (2, d)} < found
    assert not any(b in text for _, text in found)


def run_pipeline(spark, folder, rows):
    """Results of all stages, each stored and read again, for (doc_id, text, source)."""
    docs = spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    found, docs = {}, docs.repartition(3)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(folder)).write.parquet(f"{folder}/{name}")
        found[name] = docs = spark.read.parquet(f"{folder}/{name}")
    return found


def test_pipeline_mixes_rows_without_an_id_one_by_one(spark, tmp_path):
    """Made-up texts of random words; in source b, which gets twice the share of a, half of the rows have no id."""
    rng = np.random.default_rng(40)
    text = lambda: " ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(25))
    found = run_pipeline(spark, tmp_path, [(i if i % 4 != 1 else None, text(), "ab"[i % 2]) for i in range(1200)])
    words = {r.source: r.n for r in found["source mix"].groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert words["a"] == pytest.approx(1200 * 25 / 3, rel=0.05) and words["b"] == pytest.approx(1200 * 25 * 2 / 3, rel=0.05)
    assert found["packing"].count() > 0


def test_pipeline_of_no_documents(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [])["packing"].count() == 0
