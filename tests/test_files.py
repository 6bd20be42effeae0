from pyarrow import fs

from assay.sources.files import files_by_folder, read_corpus, read_csv, write_corpus, write_csv


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 2.5), (2, None, None)], "id int, name string, x double")
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), "id int, name string, x double")
    assert sorted(back.collect()) == sorted(df.collect())


def test_corpus_labels_from_folders(spark, tmp_path):
    # Two tiny class folders made up for the test.
    for label, texts in {"sci": ["átomo\nline two", "b"], "sport": ["goal"]}.items():
        (tmp_path / label).mkdir()
        for i, t in enumerate(texts):
            (tmp_path / label / f"{i}.txt").write_text(t, encoding="utf-8")
    rows = sorted((r.label, r.text) for r in read_corpus(spark, str(tmp_path)).collect())
    assert rows == [("sci", "b"), ("sci", "átomo\nline two"), ("sport", "goal")]


def test_corpus_round_trip(spark, tmp_path):
    # Texts made up for the test: an empty one, mixed line ends, no final newline.
    rows = [("a/1.txt", ""), ("a/2.txt", "x\r\ny\rz\n\n"), ("b c/3.txt", "ñ end")]
    write_corpus(spark.createDataFrame(rows, "file string, text string").repartition(3), str(tmp_path / "corpus"))
    back = read_corpus(spark, str(tmp_path / "corpus")).collect()
    assert sorted((r.label, r.text) for r in back) == [("a", ""), ("a", "x\r\ny\rz\n\n"), ("b c", "ñ end")]


def test_corpus_files_are_listed_folder_by_folder(tmp_path):
    for name in ("a/1.txt", "a/2.txt", "b/deep/3.txt", "b/_hidden", "4.txt"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("made up")
    lists = [sorted(path[len(str(tmp_path)) + 1:] for path in found) for found in files_by_folder(fs.LocalFileSystem(), str(tmp_path))]
    assert sorted(lists) == [[], ["4.txt"], ["a/1.txt", "a/2.txt"], ["b/deep/3.txt"]]
