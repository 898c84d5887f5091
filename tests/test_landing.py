"""Folders of made-up files go in, stored tables come out."""

from handsetiq.operators.ingest import SubscriberIngest
from handsetiq.plans import landing


def test_catalogue_folder_twice_and_updated(spark, tmp_path):
    crawl, store = tmp_path / "in", str(tmp_path / "store")
    (crawl / "crawl_201709").mkdir(parents=True)
    (crawl / "crawl_201709" / "Acme_data.csv").write_text("Acme,X1,10,201401\nAcme,X2,5,\n", encoding="utf-8")
    load = lambda: sorted(map(tuple, landing.load_catalog_folder(spark, str(crawl), store).collect()))
    first = [("Acme", "X1", "201401"), ("Acme", "X2", None)]
    assert load() == first and load() == first
    (crawl / "crawl_201711").mkdir()
    (crawl / "crawl_201711" / "Acme_data.csv").write_text("Acme,X2,6,201402\n", encoding="utf-8")
    assert load() == [("Acme", "X1", "201401"), ("Acme", "X2", "201402")]


def test_subscriber_folder(spark, tmp_path):
    header = "月份,IMSI,网别,性别,年龄值段,ARPU值段,终端品牌,终端型号,流量使用量,语音通话时长,短信条数\n"
    land = tmp_path / "in"
    land.mkdir()
    store = str(tmp_path / "store")
    (land / "201501_1.csv").write_text(header + "201501,460000000000001,2G,男,18-22,0-49,Acme,X1,0-499,12,3\n", encoding="utf-8")
    assert landing.ingest_subscriber_folder(spark, str(land), store) == ["201501"]
    (land / "201502_1.csv").write_text(header + "201502,460000000000001,3G,男,18-22,0-49,Acme,X2,0-499,1,3\n", encoding="utf-8")
    assert landing.ingest_subscriber_folder(spark, str(land), store) == ["201502"]
    assert landing.ingest_subscriber_folder(spark, str(land), store) == []
    job = SubscriberIngest(spark, store)
    assert [tuple(r) for r in job.profiles.current().collect()] == [("460000000000001", 2, 0, 2, "Acme", "X2")]
    assert sorted((r["month"], r["model"]) for r in job.usage().collect()) == [("201501", "X1"), ("201502", "X2")]


def test_log_folder(spark, tmp_path):
    land = tmp_path / "in"
    land.mkdir()
    (land / "cdr_20150101.log").write_text("1|20150101|A1CALL|c|1|100|200|||0|1|101010|101020\n2|20150101|A1SMS|c|1|100|200|||0|1|101010|\n#rotate\n", encoding="utf-8")
    assert landing.split_log_folder(spark, str(land), str(tmp_path / "out")) == {"lines": 3, "calls": 1, "sms": 1, "malformed": 1}
