"""The library and its tests stand alone: nothing imports the entry module or check helpers."""

import pathlib

ROOT = pathlib.Path(__file__).resolve().parents[1]


def test_library_and_tests_do_not_import_entry_or_checks():
    for folder in ("smogwatch", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            if path.resolve() == pathlib.Path(__file__).resolve():
                continue
            text = path.read_text()
            for banned in ("import __spark_entry__", "from __spark_entry__", "import _checks", "from _checks"):
                assert banned not in text, f"{path} contains {banned!r}"


def test_every_package_folder_is_present():
    for sub in ("operators", "sources", "functions", "plans", "streaming"):
        assert (ROOT / "smogwatch" / sub / "__init__.py").exists()
