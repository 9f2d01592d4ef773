"""Files as tables: whole texts with their index, rating exports, labelled image folders."""

import os
import tempfile
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from kiln.operators.image_folders import byte_values, read_image_folder, write_split_folders
from kiln.operators.text_index import build_text_index
from kiln.sources.files import read_text_files, write_files
from kiln.sources.rating_exports import read_rating_exports


def folder():
    return tempfile.mkdtemp(prefix="kiln-files-")


def store(spark, root, texts, encoding="utf-8"):
    rows = [(path, text.encode(encoding)) for path, text in texts.items()]
    write_files(spark.createDataFrame(rows, "path string, content binary"), root)


def test_whole_files_in_a_chosen_encoding(spark):
    texts = {"a.txt": " \r\ntwo\n\nlines é \n", "below/b c%20.txt": "\n", "empty.txt": "", "skip.md": "no"}
    for encoding in ("utf-8", "iso-8859-1", "utf-16"):
        root = folder()
        store(spark, root, texts, encoding)
        found = {r.path: r.text for r in read_text_files(spark, root, encoding=encoding).collect()}
        assert found == {k: v for k, v in texts.items() if k != "skip.md" and v.encode(encoding)}


def test_index_follows_its_texts_and_doubles_nothing(spark):
    words = " ".join(f"word{i}" for i in range(300))
    texts = {"a.txt": f" \n{words}\n\n tail", "b.txt": words, "c.txt": words, "gone.txt": "old text", "empty.txt": " \n"}
    table = lambda t: spark.createDataFrame(list(t.items()), "path string, text string")
    index = folder()
    first = build_text_index(table(texts), index).collect()
    assert build_text_index(table(texts), index).count() == len(first)
    texts = {k: v for k, v in texts.items() if k != "gone.txt"} | {"b.txt": "new text", "d.txt": "more"}
    found = build_text_index(table(texts), index).collect()
    assert {r.path for r in found} == {"a.txt", "b.txt", "c.txt", "d.txt"}
    for path, text in texts.items():
        chunks = sorted((r for r in found if r.path == path), key=lambda r: r.chunk_index)
        assert [r.chunk_index for r in chunks] == list(range(len(chunks)))
        assert all(text[r.start :].startswith(r.chunk) and len(r.chunk) <= 500 and len(r.embedding) == 64 for r in chunks)
        assert "".join("".join(r.chunk.split()) for r in chunks) == "".join(text.split())
    same = {}
    for r in found:
        assert same.setdefault(r.chunk, r.embedding) == r.embedding
    assert len({tuple(e) for e in same.values()}) == len(same)


def test_rating_exports_by_position(spark):
    root = folder()
    store(spark, root, {"a.txt": "7\t1\t4.5\t99\n 7\t1\t4.5 \r\n", "b.txt": "8\t2\t3", "c.csv": "x", "below/d.txt": "x"})
    rows = [(1, 7, 4.5), (1, 7, 4.5), (2, 8, 3.0)]
    assert sorted(map(tuple, read_rating_exports(spark, root).collect())) == rows
    other = folder()
    store(spark, other, {"a.dat": "4.5|x|1|7\n4.5|x|1|7\n3|x|2|8\n"})
    found = read_rating_exports(spark, other, item=3, user=2, rating=0, delimiter="|", extension=".dat")
    assert sorted(map(tuple, found.collect())) == rows


@pytest.mark.parametrize("line", ["7\t1", "", "7\t1\tgood"])
def test_a_short_line_fails_the_load_and_names_the_file(spark, line):
    root = folder()
    store(spark, root, {"fine.txt": "7\t1\t4", "short.txt": f"7\t1\t4\n{line}\n7\t1\t4\n"})
    with pytest.raises(Exception, match=r"short\.txt"):
        read_rating_exports(spark, root).count()


def test_labelled_image_folders(spark):
    """Made-up files; the classes have 1, 2, 7 and 200 of them."""
    root, sizes = folder(), {"Zebra": 1, "ant": 2, "ape": 7, "éland": 200}
    rows = [(f"{c}/{i}.img", bytes([i, 255, 0])) for c, n in sizes.items() for i in range(n)]
    write_files(spark.createDataFrame(rows, "path string, content binary"), root)
    images = read_image_folder(spark, root).withColumn("pixels", byte_values(F.col("content"))).cache()
    found = {r.path: r for r in images.collect()}
    assert len(found) == len(rows)
    for class_id, (name, n) in enumerate(sorted(sizes.items(), key=lambda x: x[0].encode())):
        for place, file in enumerate(sorted(f"{i}.img" for i in range(n))):
            r = found[f"{name}/{file}"]
            assert (r.class_name, r.class_id, r.split) == (name, class_id, "train" if place < int(0.8 * n + 0.5) else "val")
            assert r.pixels == [int(file.split(".")[0]), 255, 0]
    again = folder()
    counts = {(r.split, r.class_name): r.n_files for r in write_split_folders(images, again).collect()}
    assert counts == {(s, c): len(os.listdir(f"{again}/{s}/{c}")) for s in os.listdir(again) for c in os.listdir(f"{again}/{s}")}
    assert sum(counts.values()) == len(rows)
