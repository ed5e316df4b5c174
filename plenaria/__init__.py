"""Validate, maintain and analyse a conference database with Apache Spark."""

import sys

from pyspark import cloudpickle

from plenaria.session import build_session
from plenaria.sources.database import Database, open_database
from plenaria.sources.warehouse import Warehouse

__all__ = ["Database", "Warehouse", "build_session", "open_database"]

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
