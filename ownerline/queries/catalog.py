"""Catalog of this package's public query functions, keyed by name."""

import importlib
import inspect

_QUERY_MODULES = (
    "master",
    "enrichment",
    "responses",
    "backlog",
    "calls",
    "release",
    "names",
    "quality",
    "history",
    "ownership",
    "network",
    "learning",
    "streams",
    "steps",
)

QUERIES = {
    name: function
    for module in (
        importlib.import_module(f"ownerline.queries.{module_name}")
        for module_name in _QUERY_MODULES
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
