"""Removal of repeated phrases against brute force, on small made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest

from kiln.llm.phrase_dedup import remove_phrases

WORDS = "stone river cloud maple ember frost haven quiet north amber delta plume é 😀".split()


def prose(seed, n):
    return list(np.random.default_rng(seed).choice(WORDS, n))


def made_up_texts():
    passage = prose(1, 60)
    texts = [prose(2, 300), prose(2, 300), prose(2, 300)[:150] + ["edit"] + prose(2, 300)[151:], passage + prose(3, 50), prose(4, 40) + passage]
    texts += [["ab"] * 100, prose(5, 35), prose(5, 35), prose(6, 34), prose(6, 34), prose(7, 9000), prose(8, 20) + passage[:35], ["x" * 50_000]]
    texts += [prose(100 + i, 20 + i) + passage + prose(200 + i, 30) for i in range(40)]
    return [" ".join(t) for t in texts] + [None, "", " \n\t", "\n" + "\t\n".join(prose(5, 35)) + " ", "a b " * 40]


@pytest.mark.parametrize("sampled, least", [(16, 20), (1, 5)])
def test_repeated_phrases_equal_brute_force(spark, sampled, least):
    rows = [(i if i % 9 else None, text, "x", i) for i, text in enumerate(made_up_texts())]
    rows += [(1, "another text under the same id", "x", 1000), rows[6][:3] + (1001,)]
    words = {n: re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, _, n in rows}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    table = spark.createDataFrame(rows, "doc_id long, text string, kept string, n long").repartition(3)
    found = remove_phrases(table, sampled=sampled, least=least).collect()
    assert len(found) == len(rows)
    for r in found:
        w = words[r.n]
        gone = {i + k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(35)}
        assert (r.n_words, r.n_removed, r.kept) == (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)), r.n


def test_phrases_of_no_documents(spark):
    assert remove_phrases(spark.createDataFrame([], "doc_id long, text string")).collect() == []
