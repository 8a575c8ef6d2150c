"""Load, maintain, audit and analyse a retail star schema with Apache Spark."""

from tillhouse.session import build_session
from tillhouse.sources import Warehouse

__all__ = ["Warehouse", "build_session"]
