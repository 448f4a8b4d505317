"""Archive names and safe, repeatable moves, on files made by the test."""

import os


from landfall.operators.archive import archive_files, archive_plan
from landfall.sources.files import file_manifest, qualify

BUCKET = "gs://bucket-x/"


def test_archive_plan(spark):
    paths = ["gs://bucket-x/input_data/a.json", "gs://bucket-x/input_data/input_data_1.json",
             "gs://bucket-x/other/a.json", "gs://bucket-x/input_data/replay/input_data_backfill_7.json",
             "s3://else/input_data/b.json", "gs://bucket-x/Input_Data/c.json"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.path: (r.source, r.target, r.target_uri, r.refused) for r in archive_plan(df, BUCKET).collect()}
    assert got[paths[0]] == ("input_data/a.json", "archive/a.json", "gs://bucket-x/archive/a.json", False)
    assert got[paths[1]][1] == "archive/input_data_1.json"
    assert got[paths[2]] == ("other/a.json", None, None, True)
    assert got[paths[3]][1] == "archive/replay/input_data_backfill_7.json"
    assert got[paths[4]][0] == "s3://else/input_data/b.json"
    assert got[paths[5]][3] is True


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_moves_are_safe_and_repeatable(spark, tmp_path):
    root = str(tmp_path / "bucket") + "/"
    _write(root + "input_data/new.json", b"1\n2\n")
    _write(root + "input_data/copied.json", b"abc\n")
    _write(root + "archive/copied.json", b"abc\n")
    _write(root + "input_data/clash.json", b"abc\n")
    _write(root + "archive/clash.json", b"something else\n")
    _write(root + "input_data/_tmp.json", b"x\n")
    _write(root + "input_data/empty.json", b"")
    qroot = qualify(spark, root) + "/"
    manifest = file_manifest(spark, qroot + "input_data/*.json")
    first = {os.path.basename(r.source_uri): r.status for r in archive_files(manifest, qroot).collect()}
    assert first == {"new.json": "moved", "copied.json": "moved", "clash.json": "conflict",
                     "_tmp.json": "moved", "empty.json": "moved"}
    assert open(root + "archive/new.json", "rb").read() == b"1\n2\n"
    assert not os.path.exists(root + "input_data/new.json")
    assert not os.path.exists(root + "input_data/copied.json")
    assert open(root + "archive/clash.json", "rb").read() == b"something else\n"
    assert os.path.exists(root + "input_data/clash.json")
    again = {os.path.basename(r.source_uri): r.status for r in archive_files(manifest, qroot).collect()}
    assert again == first
    leftovers = [n for n in os.listdir(root + "archive") if ".copying-" in n]
    assert leftovers == []


def test_manifest_lists_hidden_and_empty_files(spark, tmp_path):
    root = str(tmp_path / "b") + "/"
    for name in ["input_data/a.json", "input_data/_b.json", "input_data/c.JSON", "input_data/d/e.json",
                 "input_data/orders março 8.json", "staging/f.json"]:
        _write(root + name, b"")
    qroot = qualify(spark, root) + "/"
    names = sorted(os.path.relpath(r.path[len("file:"):], root)
                   for r in file_manifest(spark, qroot + "input_data/*.json").collect())
    assert names == ["input_data/_b.json", "input_data/a.json", "input_data/orders março 8.json"]


def test_empty_glob_is_an_error(spark, tmp_path):
    import pytest
    with pytest.raises(FileNotFoundError):
        file_manifest(spark, qualify(spark, str(tmp_path)) + "/nothing/*.json")


def test_literal_file_name(spark, tmp_path):
    import pytest

    from landfall.sources.files import file_manifest, scan_manifest
    _write(str(tmp_path / "in" / "orders [v2] {a}.json"), b"x\n")
    path = qualify(spark, str(tmp_path / "in" / "orders [v2] {a}.json"))
    rows = file_manifest(spark, path, literal=True).collect()
    assert [(os.path.basename(r.path), r.length) for r in rows] == [("orders [v2] {a}.json", 2)]
    _write(str(tmp_path / "in" / "orders v.json"), b"other\n")
    lines = scan_manifest(spark, file_manifest(spark, path, literal=True)).collect()
    assert [(r.path, r.line) for r in lines] == [(path, "x")]
    with pytest.raises(FileNotFoundError):
        file_manifest(spark, path + ".missing", literal=True)


def test_ranges_of_a_file_give_each_line_once(spark, tmp_path, monkeypatch):
    import gzip
    import random

    from landfall.sources import files
    draw = random.Random(4)
    texts = {}
    for i in range(40):
        lines = [draw.choice(["", "a", "é" * draw.randrange(30), "x\r", "\u2028"]) for _ in range(draw.randrange(12))]
        texts[f"_{i}.txt"] = "\n".join(lines) + draw.choice(["", "\n"]) if lines else ""
    for name, text in texts.items():
        _write(str(tmp_path / "in" / name), text.encode())
    _write(str(tmp_path / "in" / "z.txt.gz"), gzip.compress(b"1\n\n2\n" * 9))
    _write(str(tmp_path / "in" / "bom.txt"), b"\xef\xbb\xbfa\xff\nb")
    texts |= {"z.txt.gz": "1\n\n2\n" * 9, "bom.txt": "a\ufffd\nb"}
    monkeypatch.setattr(files, "RANGE_BYTES", 7)
    found = {}
    manifest = file_manifest(spark, qualify(spark, str(tmp_path)) + "/in/*.{txt,gz}")
    for r in files.scan_lines(manifest).orderBy("path", "position").collect():
        found.setdefault(os.path.basename(r.path), []).append(r.line)
    assert found == {n: t.removesuffix("\n").split("\n") for n, t in texts.items() if t}
