"""Plan discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tideglass import plans


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``tideglass.plans`` that take ``(spark, data_dir, ...)``."""
    plans_by_name = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.name
            )
            parameters = (
                list(inspect.signature(member).parameters) if is_module_function else []
            )
            if name[0] != "_" and parameters[:2] == ["spark", "data_dir"]:
                plans_by_name[name] = member
    return plans_by_name


def get_unattended_plans() -> dict[str, Callable[..., DataFrame]]:
    """Filter :func:`get_all_plans` to plans that need no extra location and terminate unaided."""
    excluded = (
        "import_event_exports",
        "load_changed_event_files",
        "poll_adsb_feed",
        "search_track_store",
        "stored_event_review",
        "upload_tiles",
        "watch_consumer_health",
        "watch_topic_stores",
    )
    return {
        name: plan for name, plan in get_all_plans().items() if name not in excluded
    }
