"""Test that the API names referenced in the README exist."""

import re
from importlib import import_module
from pathlib import Path

import tradeloom.llm

README_TEXT = (
    Path(tradeloom.llm.__file__).with_name("README.md").read_text(encoding="utf-8")
)


def test_every_imported_and_listed_name_exists():
    imported = re.findall(
        r"^from tradeloom\.llm\.(\w+) import (.+)$", README_TEXT, re.MULTILINE
    )
    listed = re.findall(r"^\| [\w ]+ \| `(\w+)\.([^|]+)\|", README_TEXT, re.MULTILINE)
    symbols = [
        (module, name)
        for module, names in imported + listed
        for name in re.findall(r"\w+", names)
    ]
    assert imported and listed
    assert [
        name
        for module, name in symbols
        if not hasattr(import_module(f"tradeloom.llm.{module}"), name)
    ] == []
