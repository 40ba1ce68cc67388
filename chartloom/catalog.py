"""Job discovery and the reference SQL for each job's expected result."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

from chartloom import plans, streaming

Job = Callable[..., DataFrame]

_PACKAGES = (plans, streaming)
_INCLUDE = re.compile(r"\{\{(\w+)(?: (\w+))?\}\}")


def _is_job_function(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        param.name for param in parameters if param.default is inspect.Parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


@cache
def jobs() -> dict[str, Job]:
    """Return the jobs in ``plans`` and ``streaming``, keyed by name.

    A job is a public function whose only required parameters are ``spark`` and ``data_dir``.
    """
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in _PACKAGES
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job_function(function)
    }


def expected_sql(name: str, argument: str | None = None) -> str | None:
    """Return the DuckDB query that independently computes a job's expected result.

    Queries read from views named after the tables. Estimation and modelling jobs have no query,
    so the result is None for them. In the ``sql`` directories, ``{{part argument}}`` expands to
    the contents of ``_part.sql`` with ``$input`` replaced by the argument.
    """
    for package in _PACKAGES:
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            sql = (
                sql_file.read_text(encoding="utf-8")
                .strip()
                .replace("$input", argument or "")
            )
            return _INCLUDE.sub(
                lambda match: expected_sql(f"_{match[1]}", match[2]), sql
            )
    return None
