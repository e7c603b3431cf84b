"""Job registry: the public functions in `plans` and `streaming` whose first parameters are `(spark, data)`."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from shelfcast import plans, streaming

Job = Callable[..., DataFrame]


def _discover_jobs(package: ModuleType) -> Iterator[tuple[str, Job]]:
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, func in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(inspect.signature(func).parameters)[
                :2
            ] == ["spark", "data"]:
                yield name, func


JOBS: dict[str, Job] = {
    name: job for package in (plans, streaming) for name, job in _discover_jobs(package)
}
