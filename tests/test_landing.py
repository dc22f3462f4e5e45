"""Text deliveries with short, long and reordered records lose nothing."""

from __future__ import annotations

import pytest

from skyledger.sources.landing import Layout, land_text_files


def test_records_land_by_column_name_or_in_quarantine(spark, tmp_path):
    # Made-up deliveries; the second file has its columns the other way round.
    files = {
        "a.csv": 'x,y,z\n1,,3\n"say ""hi"", \\ you","",\n4,5\n6,"7,\n7",8,9\n1,,3\n',
        "b.csv": 'z,y,x\n"two\nlines",b," padded "\n',
    }
    for name, text in files.items():
        (tmp_path / "in" / f"source_file={name}").mkdir(parents=True)
        (tmp_path / "in" / f"source_file={name}" / "part.csv").write_text(text)
    raw, quarantine = land_text_files(spark, str(tmp_path / "in"), ["x", "y", "z"], str(tmp_path / "out"))
    assert sorted(map(tuple, raw.drop("layout").collect()), key=str) == sorted([
        ("1", None, "3", "a.csv"), ("1", None, "3", "a.csv"), ('say "hi", \\ you', "", None, "a.csv"), (" padded ", "b", "two\nlines", "b.csv")], key=str)
    assert sorted(tuple(r) for r in quarantine.select("source_file", "reject_reason").collect()) == [
        ("a.csv", "too_few_fields"), ("a.csv", "too_many_fields")]
    assert {r.record.strip() for r in quarantine.collect()} == {"4,5", '6,"7,\n7",8,9'}


def test_a_file_without_its_header_is_refused(spark, tmp_path):
    (tmp_path / "in" / "source_file=a.csv").mkdir(parents=True)
    (tmp_path / "in" / "source_file=a.csv" / "part.csv").write_text("1,2,3\n")
    with pytest.raises(ValueError, match="a.csv"):
        land_text_files(spark, str(tmp_path / "in"), ["x", "y", "z"], str(tmp_path / "out"))


def deliver(folder, **files):
    for name, text in files.items():
        (folder / f"source_file={name}").mkdir(parents=True)
        (folder / f"source_file={name}" / "part.csv").write_text(text)


def test_layouts_land_in_one_table_and_later_runs_add_only_new_files(spark, tmp_path):
    """Made-up deliveries: x was once called old_x, and z came later."""
    layouts = [Layout(1, {"old_x": "x", "y": "y"}), Layout(2, {"x": "x", "y": "y", "z": "z"})]
    deliver(tmp_path / "in", a="y,old_x\n1,2\n")
    first, _ = land_text_files(spark, str(tmp_path / "in"), ["x", "y"], str(tmp_path / "out"), layouts[:1])
    assert list(map(tuple, first.collect())) == [("2", "1", "a", 1)]
    deliver(tmp_path / "in", b='x,y,z\n3,"",5\n6,7\n')
    for _ in range(2):
        raw, quarantine = land_text_files(spark, str(tmp_path / "in"), ["x", "y", "z"], str(tmp_path / "out"), layouts)
        assert sorted(map(tuple, raw.collect())) == [("2", "1", None, "a", 1), ("3", "", "5", "b", 2)]
        assert [r.record.strip() for r in quarantine.collect()] == ["6,7"]
