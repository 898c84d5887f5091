"""File readers round-trip what the tables hold."""

import os


import compare
from handsetiq.operators import model as model_ops
from handsetiq.sources import files


def test_subscriber_csv_round_trip(spark, tmp_path):
    # Made-up subscriber lines for the test, including a quoted comma and empty fields (read as null).
    header = "月份,IMSI,网别,性别,年龄值段,ARPU值段,终端品牌,终端型号,流量使用量,语音通话时长,短信条数\n"
    lines = [
        '201501,460000000000001,2G,男, 60以上,"",Apple,"P1, 64GB",0-499, 12,3\n',
        "201501,460000000000002,,,,,,,,N/A,\n",
    ]
    (tmp_path / "201501_1.csv").write_text(header + "".join(lines), encoding="utf-8")
    df = files.read_subscriber_csv(spark, str(tmp_path))
    rows = [r.asDict() for r in df.orderBy("imsi").collect()]
    assert rows[0]["age"] == " 60以上" and rows[0]["arpu"] is None and rows[0]["model"] == "P1, 64GB" and rows[0]["call"] == " 12"
    assert rows[1]["net"] is None and rows[1]["call"] == "N/A" and rows[1]["msg"] is None
    assert {r["file_name"] for r in rows} == {"201501_1.csv"}


def test_catalog_csv_relative_names(spark, tmp_path):
    (tmp_path / "crawl_201709").mkdir()
    (tmp_path / "crawl_201709" / "Apple_data.csv").write_text('Apple,X1,10,201401\nApple,"X 2, mini",5,\n', encoding="utf-8")
    (tmp_path / "Apple_data.csv").write_text("Apple,X1,10,201402\n", encoding="utf-8")
    df = files.read_catalog_csv(spark, str(tmp_path))
    got = sorted((r.model, r.create_time, r.file_name) for r in df.collect())
    assert got == [("X 2, mini", None, "crawl_201709/Apple_data.csv"), ("X1", "201401", "crawl_201709/Apple_data.csv"), ("X1", "201402", "Apple_data.csv")]


def test_libsvm_reader_agrees_with_line_parser(spark, tmp_path):
    base = compare.data_dir("sf0.001")
    lines = spark.read.parquet(f"{base}/svm_examples.parquet").where("file_name = 'handset.train'").orderBy("line")
    texts = [r.line for r in lines.collect()]
    path = tmp_path / "train.svm"
    path.write_text("".join(t.strip() + "\n" for t in texts), encoding="utf-8")
    from_file = files.read_libsvm(spark, str(path), 126).collect()
    parsed = model_ops.libsvm_vectors(model_ops.parse_libsvm(lines), 126).collect()
    a = sorted((r.label, tuple(r.features.toArray())) for r in from_file)
    b = sorted((r.label, tuple(r.features.toArray())) for r in parsed)
    assert a == b


def test_text_lines_keep_file_names(spark, tmp_path):
    (tmp_path / "cdr_20150101.log").write_text("1|20150101|A1CALL\n\n#rotate\n", encoding="utf-8")
    df = files.read_text_lines(spark, str(tmp_path))
    assert sorted((r.line, r.file_name) for r in df.collect()) == [("", "cdr_20150101.log"), ("#rotate", "cdr_20150101.log"), ("1|20150101|A1CALL", "cdr_20150101.log")]
    assert os.path.exists(tmp_path / "cdr_20150101.log")
