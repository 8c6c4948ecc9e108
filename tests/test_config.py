"""Configuration files read from JSON keep rule order and types."""

from __future__ import annotations

import json
import os
import tempfile

from tallyline.sources.config import read_id_list_json, read_link_config_json


def test_link_config_json(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up listing config.
    cfg = {
        "100": {"sheet": "A", "fac_name": "F", "start_row": 2, "end_row": 5, "use_v2": True,
                "rename_cols": {"old": "new"}, "replace_char": {"z": "y", "b": "c", "a": "b"}},
        "200": {"sheet": "B", "fac_name": "G", "start_row": 1, "end_row": 3},
    }
    path = os.path.join(folder, "links.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(cfg, f, ensure_ascii=False)
    rows = {r["link_id"]: r for r in read_link_config_json(spark, path).collect()}
    assert rows["100"]["start_row"] == 2 and rows["100"]["use_v2"] is True
    assert [(r["find"], r["replace_with"]) for r in rows["100"]["replace_char"]] == [("z", "y"), ("b", "c"), ("a", "b")]
    assert rows["200"]["rename_cols"] is None and rows["200"]["use_v2"] is None


def test_id_list_json(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "fake.json")
    with open(path, "w") as f:
        json.dump(["T1", "T2", "T1", "T3 "], f)
    assert sorted(r[0] for r in read_id_list_json(spark, path).collect()) == ["T1", "T2", "T3 "]
