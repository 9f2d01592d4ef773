import math
import unicodedata
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from kiln.operators import augment_text, text
from kiln.operators.word_vectors import skip_gram_vectors
from kiln.plans import reviews


def test_hashed_bigrams_against_brute_force(spark, sf001):
    texts = {r.review_id: r.text for r in reviews.reviews_letters_only(spark, sf001).collect()}
    want = set()
    for rid, t in texts.items():
        toks = [w for w in (t or "").split(" ") if w]
        for bg, c in Counter(f"{a} {b}" for a, b in zip(toks, toks[1:])).items():
            want.add((rid, bg, c))
    rows = reviews.reviews_hashed_ngrams(spark, sf001).collect()
    assert {(r.review_id, r.bigram, r["count"]) for r in rows} == want
    buckets = {}
    for r in rows:
        assert 0 <= r.bucket < 2_000_000
        assert buckets.setdefault(r.bigram, r.bucket) == r.bucket


def test_ascii_fold_against_python(spark, sf001):
    src = {r.review_id: r.review_text for r in reviews.distinct_reviews(spark, sf001).collect()}
    got = {r.review_id: r.text for r in reviews.reviews_ascii_fold(spark, sf001).collect()}
    for rid, t in src.items():
        want = None if t is None else unicodedata.normalize("NFKD", t).encode("ascii", "ignore").decode("ascii")
        assert got[rid] == want


def test_chunks_are_slices_of_the_text(spark, sf001):
    src = {r.review_id: r.review_text for r in reviews.distinct_reviews(spark, sf001).collect()}
    for r in reviews.reviews_chunk_text(spark, sf001).collect():
        assert 1 <= len(r.chunk) <= 500
        assert src[r.review_id][r.start : r.start + len(r.chunk)] == r.chunk


def test_mlm_rows(spark, sf001):
    rows = reviews.reviews_mlm_mask(spark, sf001).collect()
    toks = {r.review_id: [w for w in (r.text or "").split(" ") if w] for r in reviews.reviews_letters_only(spark, sf001).collect()}
    assert sum(len(r.input_ids) - 2 for r in rows) == sum(map(len, toks.values()))
    for r in rows:
        n = min(len(toks[r.review_id]) - 510 * r.block, 510)
        assert len(r.input_ids) == n + 2 and r.input_ids[0] == 2 and r.input_ids[-1] == 3
        assert sum(1 for x in r.labels if x != 0) == r.n_masked
        if n:
            assert max(1, int(0.15 * n)) <= r.n_masked <= int(0.15 * n) + 1
        assert r.labels[0] == 0 and r.labels[-1] == 0


def test_long_sequences_are_masked_in_blocks(spark):
    df = spark.range(1).select("id", F.sequence(F.lit(5), F.lit(1204)).alias("ids"))
    rows = sorted(text.mlm_mask(df, "id", "ids", seed=1, vocab_size=2000).collect(), key=lambda r: r.block)
    assert [len(r.input_ids) for r in rows] == [512, 512, 182]
    restored = [y or x for r in rows for x, y in list(zip(r.input_ids, r.labels))[1:-1]]
    assert restored == list(range(5, 1205))


def test_frequent_words_have_vectors(spark, sf001):
    found = {r.word: r.vector for r in reviews.reviews_word_vectors(spark, sf001).collect()}
    counts = text.token_counts(reviews.review_tokens(spark, sf001), "tokens").where("count >= 5")
    assert set(found) == {r.token for r in counts.collect()}
    assert all(len(v) == 50 and 0 < sum(x * x for x in v) < float("inf") for v in found.values())


def test_balanced_corpus_laws(spark, sf001):
    out = reviews.reviews_balanced_corpus(spark, sf001)
    assert out.where(F.length("text") <= 100).count() == 0
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    corpus = reviews.polarity_corpus(spark, sf001)
    n0 = corpus.where("label = 0").count()
    n1 = corpus.where("label = 1").count()
    assert counts.get(0, 0) == n0
    assert abs(counts.get(1, 0) - min(n0, n1)) <= 4 * max(n0, 1) ** 0.5


def test_tfidf_follows_from_the_corpus(spark, sf001):
    rows = reviews.reviews_tfidf_features(spark, sf001).collect()
    corpus = {r.review_id: r for r in reviews.balanced_corpus(reviews.polarity_corpus(spark, sf001)).collect()}
    terms = {i: [*(w := r.text.split(" ")), *map(" ".join, zip(w, w[1:]))] for i, r in corpus.items()}
    train = [i for i, r in corpus.items() if r.split == "train"]
    df = Counter(t for i in train for t in set(terms[i]))
    assert {r.review_id for r in rows} == set(corpus)
    for r in rows:
        assert (r.label, r.split) == (corpus[r.review_id].label, corpus[r.review_id].split)
        counts = Counter(t for t in terms[r.review_id] if t in df)
        assert [f.term for f in r.features] == sorted(counts, key=str.encode)
        for f in r.features:
            assert math.isclose(f.weight, counts[f.term] * math.log((len(train) + 1) / (df[f.term] + 1)), abs_tol=1e-12)


def test_classifier_is_right_in_four_of_five_cases(spark, sf001):
    scored = reviews.reviews_text_classifier(spark, sf001).collect()
    assert all(r.predicted == (r.probability > 0.5) for r in scored)
    assert sum(r.label == r.predicted for r in scored) >= 0.8 * len(scored)


def test_word_vectors_repeat_and_know_who_keeps_company(spark):
    """Made-up texts on two topics: words of one topic lie closer to each other."""
    rng = np.random.default_rng(11)
    topics = [[f"{t}{i}" for i in range(12)] for t in ("sea", "sky")]
    texts = [(i, rng.choice(topics[i % 2], 30).tolist() + ["common", f"rare{i % 150}"]) for i in range(600)]
    table = spark.createDataFrame(texts, "id long, tokens array<string>")
    first, again = (
        {r.word: r.vector for r in skip_gram_vectors(table.repartition(n), "id", "tokens", epochs=6).collect()} for n in (2, 5)
    )
    assert first == again
    assert set(first) == {w for w, n in Counter(w for _, t in texts for w in t).items() if n >= 5}
    unit = {w: np.array(v) / np.linalg.norm(v) for w, v in first.items()}
    near = [np.mean([unit[a] @ unit[b] for a in topics[0] for b in t if a != b]) for t in topics]
    assert near[0] > near[1] + 0.3


def test_word_vectors_stay_finite_on_long_texts_of_few_words(spark):
    """Made-up texts in which each word comes back hundreds of times."""
    rng = np.random.default_rng(5)
    texts = [(i, [f"w{w}" for w in rng.integers(0, 40, 4000)]) for i in range(60)]
    rows = skip_gram_vectors(spark.createDataFrame(texts, "id long, tokens array<string>"), "id", "tokens").collect()
    assert len(rows) == 40
    assert all(np.isfinite(r.vector).all() and np.any(r.vector) for r in rows)


def test_words_are_deleted_in_all_slots(spark):
    few = spark.createDataFrame([(i, ["a", "b", "c"]) for i in range(50)], "id long, tokens array<string>").coalesce(1)
    assert augment_text.random_delete(few, ["id"], "tokens", seed=1).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_character_ngrams(spark, sf001):
    rows = reviews.reviews_char_ngrams(spark, sf001).collect()
    words = {r.token for r in text.token_counts(reviews.review_tokens(spark, sf001), "tokens").where("count >= 5").collect()}
    want = {}
    for w in words:
        marked = f"<{w}>"
        want[w] = Counter(marked[i : i + n] for n in range(3, 7) for i in range(len(marked) - n + 1))
    assert {(r.word, r.ngram, r["count"]) for r in rows} == {(w, g, n) for w, grams in want.items() for g, n in grams.items()}
    assert len({(r.ngram, r.bucket) for r in rows}) == len({r.ngram for r in rows}) and all(0 <= r.bucket < 2_000_000 for r in rows)
    known = text.character_ngrams(spark.createDataFrame([("the",), ("a",)], "word string")).collect()
    assert sorted((r.word, r.ngram) for r in known) == [("a", "<a>")] + [("the", g) for g in sorted(["<th", "the", "he>", "<the", "the>", "<the>"])]


def test_batches_are_padded_to_their_longest_review(spark, odd):
    rows = reviews.reviews_padded_batches(spark, odd).toPandas()
    ids = {r.token: r.token_id for r in reviews.build_vocabulary(spark, odd).collect()}
    tokens = {r.review_id: r.tokens or [] for r in reviews.review_tokens(spark, odd).collect()}
    assert set(rows.review_id) == set(tokens) and rows.review_id.is_unique
    for _, batch in rows.groupby("batch_id"):
        longest = max(len(tokens[i]) for i in batch.review_id)
        for r in batch.itertuples():
            own = [ids.get(t, 1) for t in tokens[r.review_id]]
            assert list(r.input_ids) == own + [0] * (longest - len(own))
            assert list(r.attention_mask) == [1] * len(own) + [0] * (longest - len(own))
    assert sorted(rows.groupby("batch_id").size())[1:] == [64] * (rows.batch_id.nunique() - 1)
