"""Rare-variant prioritization for case/control sequencing studies, on Apache Spark."""

import sys

from pyspark import cloudpickle

from raresift.session import build_session
from raresift.settings import Settings
from raresift.sources.study import StudyFiles

__all__ = ["Settings", "StudyFiles", "build_session"]
__version__ = "0.1.0"

# Pickle the few task-side Python functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
