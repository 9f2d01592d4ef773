import re

from pyspark.sql import functions as F
from kiln.plans import reviews
from tests.oracle import assert_matches

CASES = [
    ("reviews_class_tally", reviews.CLASS_TALLY_SQL),
    ("reviews_char_encode", reviews.CHAR_IDS_SQL),
    ("reviews_char_one_hot", reviews.CHAR_ONE_HOT_SQL),
    ("reviews_labelled_export", reviews.LABELLED_LINES_SQL),
    ("reviews_normalize_punctuation", reviews.NORMALIZED_PUNCTUATION_SQL),
    ("reviews_letters_only", reviews.LETTERS_ONLY_SQL),
    ("reviews_content_words", reviews.CONTENT_WORDS_SQL),
    ("reviews_describe_by_group", reviews.SUMMARY_PROFILE_SQL),
    ("reviews_vocabulary", reviews.VOCABULARY_SQL),
    ("reviews_pad_sequences", reviews.PADDED_IDS_SQL),
    ("reviews_weighted_split", reviews.WEIGHTED_SPLIT_SQL),
    ("reviews_shuffle_batches", reviews.SHUFFLE_BATCHES_SQL),
    ("text_random_delete", reviews.RANDOM_DELETE_SQL),
]


def test_against_reference_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        for name, sql in CASES:
            assert_matches(getattr(reviews, name)(spark, data_dir), data_dir, sql)


def test_augmentation_laws(spark, sf001):
    base = {r.review_id: r.text for r in reviews.reviews_letters_only(spark, sf001).collect()}
    toks = {k: [t for t in (v or "").split(" ") if t] for k, v in base.items()}
    swapped = {r.review_id: r.text.split(" ") if r.text else [] for r in reviews.text_random_swap(spark, sf001).collect()}
    assert all(sorted(swapped[k]) == sorted(toks[k]) for k in toks)
    replaced = {r.review_id: r.text.split(" ") if r.text else [] for r in reviews.text_synonym_replace(spark, sf001).collect()}
    assert all(len(replaced[k]) == len(toks[k]) for k in toks)
    deleted = {r.review_id: r.text.split(" ") if r.text else [] for r in reviews.text_random_delete(spark, sf001).collect()}
    for k, words in toks.items():
        if words:
            assert deleted[k], k
            it = iter(words)
            assert all(w in it for w in deleted[k])
    inserted = {r.review_id: r.text.split(" ") if r.text else [] for r in reviews.text_random_insert(spark, sf001).collect()}
    for k, words in toks.items():
        it = iter(inserted[k])
        assert all(w in it for w in words)
        assert len(inserted[k]) - len(words) <= max(1, int(0.1 * len(words)))
    aug = reviews.text_augment(spark, sf001)
    per = aug.groupBy("review_id").agg(F.count(F.lit(1)).alias("n"), F.max("variant").alias("mx"))
    assert per.where("n != 9 OR mx != 8").count() == 0
    tech = aug.groupBy("review_id", "technique").count()
    assert tech.where("count > 3").count() == 0


def test_text_classifier_accuracy(spark, sf001):
    out = reviews.reviews_text_classifier(spark, sf001)
    assert out.where("(probability > 0.5) != (predicted = 1)").count() == 0
    acc = out.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    majority = out.agg(F.avg("label")).first()[0]
    assert acc > max(majority, 1 - majority)
