"""The library stands alone: it imports neither the check tooling nor the entry module."""

from __future__ import annotations

import ast
import pathlib

import weathervane

ROOT = pathlib.Path(weathervane.__file__).parent


def _imports(path: pathlib.Path) -> set[str]:
    names = set()
    for node in ast.walk(ast.parse(path.read_text())):
        if isinstance(node, ast.Import):
            names |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_library_imports_only_itself_and_public_packages():
    allowed = {"weathervane", "pyspark", "numpy", "pandas", "__future__", "collections", "dataclasses",
               "decimal", "itertools", "math", "uuid", "sys", "argparse", "inspect", "pyarrow"}
    # Optional parts have packages of their own.
    for path in set(ROOT.rglob("*.py")) - set(ROOT.glob("llm/*.py")):
        assert "weathervane.llm" not in path.read_text(), path
        assert _imports(path) <= allowed, (path, _imports(path) - allowed)
