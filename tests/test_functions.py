"""Column helpers against plain Python on fixed and generated strings."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from doccorpus.functions import odata, paths, text

PREFIX = "https://files.example.org//"


def _one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_path_term_segments(spark):
    values = [
        PREFIX + "49/a.doc", PREFIX + "50/a.doc", PREFIX + "0/a.doc", PREFIX + "07/a.doc",
        PREFIX + "/MEDIA/a.mp3", PREFIX + "2013/a.pdf", PREFIX + "FILER/a", PREFIX + "12",
        "https://www.example.org/viewer/View.aspx?DocId=1", PREFIX + "x" + PREFIX + "5/a", None,
    ]
    got = _one(spark, paths.path_term(F.col("v")), values)
    assert got == [49, None, 0, 7, None, None, None, 12, None, None, None]


def test_file_format_and_suffix(spark):
    values = ["a.DOC", "v.ASPX?id=1", "a.pdf?x=1", "v.aspx?f=a.wmv", "noext", "a.Doc"]
    assert _one(spark, paths.file_format(F.col("v")), values) == ["doc", "aspx", "pdf?x=1", "wmv", "noext", "doc"]
    assert _one(spark, paths.is_word(F.col("v")), ["a.Doc", "a.rtf", "a.DOCX", "a.doc"]) == [False, False, True, True]


def test_strip_txt(spark):
    got = _one(spark, paths.strip_txt(F.col("v")), ["a.txt.doc.txt", "desktop.ini", "x.DOC.txt", "a.TXT"])
    assert got == ["a.txt.doc", "desktop.ini", "x.DOC", "a.TXT"]


def test_word_counts_edge_cases(spark):
    values = ["", "  a  ", "a\x0bb\xa0c\x1cd \x07", "‏﻿", "\x07 \x07\x07 a\x07b"]
    assert _one(spark, text.word_count(F.col("v")), values) == [0, 1, 5, 1, 3]
    assert _one(spark, text.word_count(F.col("v"), clean=True), values) == [0, 1, 4, 1, 2]
    assert _one(spark, text.mark_word_count(F.col("v")), values) == [0, 0, 1, 0, 2]


def test_whole_mb_rounds_half_to_even(spark):
    got = _one(spark, text.whole_mb(F.col("v")), [524288, 1572864, 2621440, 0], "v long")
    assert got == [0.0, 2.0, 2.0, 0.0]


def test_page_names_and_next_url(spark):
    got = _one(spark, odata.page_name(F.col("v")), ["DocBill?$skiptoken=3L", None])
    assert got == ["DocBill_3L", "last_json"]
    got = _one(spark, odata.next_url(F.col("v")), ["DocBill?$skiptoken=3L", None])
    assert got == ["https://api.example.org/odata/Info.svc/DocBill?$format=json&$skiptoken=3L", None]


# Unicode text drawn from white space, table marks, Hebrew and ASCII letters.
_alphabet = st.sampled_from(list(" \t\r\n\x0b\x0c\x1c\x85\xa0   　\x07‏אבגabc"))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=_alphabet, max_size=30), min_size=1, max_size=20))
def test_word_count_matches_python_split(spark, texts):
    got = _one(spark, text.word_count(F.col("v")), texts)
    assert got == [len(t.split()) for t in texts]
    got = _one(spark, text.word_count(F.col("v"), clean=True), texts)
    assert got == [brute.words(t, clean=True) for t in texts]


_path = st.builds(
    lambda seg, name, ext: PREFIX + seg + "/" + name + "." + ext,
    st.sampled_from(["0", "07", "12", "49", "50", "2013", "", "MEDIA", "-3"]),
    st.text(alphabet="ab_1", min_size=1, max_size=5),
    st.sampled_from(["doc", "DOC", "Doc", "pdf?v=2", "aspx?x=a.wmv"]),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(_path, min_size=1, max_size=20))
def test_path_helpers_match_python(spark, values):
    assert _one(spark, paths.path_term(F.col("v")), values) == [brute.path_term(v) for v in values]
    assert _one(spark, paths.file_format(F.col("v")), values) == [brute.file_format(v) for v in values]
    assert _one(spark, paths.base_name(F.col("v")), values) == [v.split("/")[-1] for v in values]


def test_cluster_settings_scale_with_input():
    from doccorpus.session import cluster_settings

    small = cluster_settings(10 * 1024**2)
    big = cluster_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
