"""Tests that task code is pickled by value, so executors do not need the package installed."""

import importlib
import inspect
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

from pitchledger import llm

EXECUTOR_SCRIPT = "import pickle, sys; sys.modules['pitchledger'] = None; pickle.load(sys.stdin.buffer)"


def test_arrow_functions_unpickle_without_package_installed():
    module_names = (
        info.name for info in pkgutil.iter_modules(llm.__path__, f"{llm.__name__}.")
    )
    task_functions = {
        function
        for module in map(importlib.import_module, module_names)
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if "pyarrow" in str(function.__annotations__.get("return"))
    }
    assert len(task_functions) > 15
    subprocess.run(
        [sys.executable, "-c", EXECUTOR_SCRIPT],
        input=cloudpickle.dumps(task_functions),
        check=True,
    )
