"""File readers on small files written by the test (made-up contents)."""

from __future__ import annotations

import datetime as dt

from fleetscope.sources import result_sets, settings_files
from fleetscope.tables import SCHEMAS


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_result_sets_null_empty_escapes_and_empty_file(spark, tmp_path):
    cols = "id\tuser\thost\tdb\tcommand\ttime\tstate\tinfo"
    write(tmp_path / "capture_id=7" / "part.txt",
          cols + "\n5\tapp\t10.0.0.1:1\tNULL\tQuery\t3\t\tselect 'a\\tb'\\nfrom t\n")
    write(tmp_path / "capture_id=8" / "part.txt", "")
    rows = result_sets.read_result_sets(spark, str(tmp_path), SCHEMAS["session_snapshots"]).collect()
    assert [tuple(r) for r in rows] == [(7, 5, "app", "10.0.0.1:1", None, "Query", 3, "", "select 'a\tb'\nfrom t")]


def test_settings_numbering_tabs_and_missing_values(spark, tmp_path):
    write(tmp_path / "capture_id=3" / "dump=variables" / "part.txt",
          "Variable_name\tValue\nsql_mode\tA\tB\nno_tab_here\n\tno name\n")
    rows = sorted(tuple(r) for r in settings_files.read_settings(spark, str(tmp_path)).collect())
    assert rows == [(3, "variables", 1, "Variable_name", "Value"), (3, "variables", 2, "sql_mode", "A\tB"),
                    (3, "variables", 3, "no_tab_here", None), (3, "variables", 4, None, "no name")]
