"""Discovery of built-in jobs by name."""

import importlib
import inspect
import pkgutil

from modelyard import jobs
from modelyard.jobs.inputs import Job

SUPPORT_MODULES = ("catalog", "inputs")


def discover_jobs() -> dict[str, Job]:
    """Every public function of the job modules, under names such as ``marketing.train_and_evaluate``."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        if module_info.name in SUPPORT_MODULES or module_info.name.endswith("_sql"):
            continue
        module = importlib.import_module(f"{jobs.__name__}.{module_info.name}")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs_by_name[f"{module_info.name}.{name}"] = member
    return jobs_by_name


def accepts_output_dir(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters
